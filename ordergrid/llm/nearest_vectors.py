"""Approximate nearest neighbours by inner product: p-stable hash tables with several buckets probed in each."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.session import ensure_checkpoint_dir

#: Hash tables, the width of a cell (projections of a vector of length 1 have a spread of 1), and most probes in a table.
TABLES, WIDTH, MOST_PROBES = 8, 2.0, 400
#: Query vectors whose exact neighbours set the number of probes, and the share of those that must be found.
SAMPLE, RECALL = 200, 0.97
#: Vector components of one table that a task compares at once, about.
GROUP_VALUES = 4_000_000
VECTORS = "id bigint, vector array<double>"


def probing_order(functions: int, most: int) -> np.ndarray:
    """Sets of cell borders to cross, likeliest first: one row a probe, columns by ascending distance of the border.

    The order follows the expected squares of the sorted distances. No set crosses both
    borders of one cell. The first probe crosses none.
    """
    n = 2 * functions
    ranks = np.arange(1, functions + 1)
    near = ranks * (ranks + 1) / (4 * (functions + 1) * (functions + 2))
    far = 1 - ranks / (functions + 1) + near
    cost = np.concatenate([near, far[::-1]])
    probes, heap, tie = [np.zeros(n, np.int64)], [], count()
    if functions:
        heap.append((cost[0], next(tie), (0,)))
    while heap and len(probes) < most:
        total, _, crossed = heapq.heappop(heap)
        if not any(n - 1 - j in crossed for j in crossed):
            probes.append(np.isin(np.arange(n), crossed).astype(np.int64))
        last = crossed[-1]
        if last + 1 < n:
            heapq.heappush(heap, (total + cost[last + 1], next(tie), (*crossed, last + 1)))
            heapq.heappush(heap, (total + cost[last + 1] - cost[last], next(tie), (*crossed[:-1], last + 1)))
    return np.array(probes)


class HashTables:
    """Random projections cut into cells; a bucket is the cells of all functions of one table.

    Indexed vectors get one more component that brings them all to the length ``longest``,
    queries a zero there. Then the nearest vector is the one with the largest inner product.

    Buckets that share the cells of the first ``grouped`` functions form a group, so most
    probes of a query fall in few groups.
    """

    def __init__(self, dims: int, functions: int, longest: float, grouped: int = 0, seed: int = 7):
        self.longest, self.functions, self.tables = longest, functions, TABLES if functions else 1
        random = np.random.default_rng(seed)
        self.axes = random.standard_normal((dims + 1, self.tables * functions)) / WIDTH
        self.shifts = random.random(self.tables * functions)
        mix = random.integers(1 << 62, size=functions) | 1
        self.mixes = mix, mix * (np.arange(functions) < grouped)
        self.order = probing_order(functions, MOST_PROBES)

    def _places(self, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        places = np.concatenate([vectors, extra[:, None]], 1) @ self.axes + self.shifts
        return places.reshape(len(vectors), self.tables, self.functions)

    def buckets(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each vector in each table, and its group."""
        scaled = vectors / self.longest
        cells = np.floor(self._places(scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1))))).astype(np.int64)
        bucket, group = (cells @ mix for mix in self.mixes)
        return bucket, group * self.tables + np.arange(self.tables)

    def probes(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` likeliest buckets of each query in each table, in order, and their groups."""
        places = self._places(queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries)))
        cells = np.floor(places)
        borders = np.concatenate([places - cells, 1 - places + cells], 2)
        nearest, found = borders.argsort(2), []
        for mix in self.mixes:
            steps = np.concatenate([-mix, mix])[nearest]
            found.append((cells.astype(np.int64) @ mix)[:, :, None] + steps @ self.order[:most].T)
        return found[0], found[1] * self.tables + np.arange(self.tables)[:, None]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _best(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query, ties by smaller id; a pair counts once."""
    order = np.lexsort((found, -score, query))
    q, f = query[order], found[order]
    order = order[np.concatenate([[True], (q[1:] != q[:-1]) | (f[1:] != f[:-1])])] if len(order) else order
    q = query[order]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


def _exact(vectors: DataFrame, queries: np.ndarray, k: int) -> list:
    """The true neighbours of a few queries among all vectors, as rows of query number, id and vector."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ _matrix(batch["vector"]).T
            top = np.argsort(-scores, 1, kind="stable")[:, :k]
            rows = top.ravel()
            number = np.repeat(np.arange(len(queries)), top.shape[1])
            taken = batch.take(pa.array(rows))
            yield pa.record_batch({"query": number, "score": scores[number, rows], "id": taken["id"], "vector": taken["vector"]})

    found = vectors.mapInArrow(compare, f"query bigint, score double, {VECTORS}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "vector").collect()


def _fit(vectors: DataFrame, queries: DataFrame, rows: int, dims: int, longest: float, k: int) -> tuple[HashTables, int]:
    """Hash tables for ``rows`` vectors and the number of probes that finds ``RECALL`` of a sample's true neighbours.

    If ``MOST_PROBES`` don't suffice, tables get fewer functions, down to none: then there
    is one bucket, and every query meets every vector.
    """
    sample = _matrix(pa.array([r.vector for r in queries.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()], pa.list_(pa.float64())))
    true = _exact(vectors, sample, k)
    query, near = np.array([r["query"] for r in true]), np.array([r.vector for r in true])
    functions, grouped = max(2, ceil(log2(rows + 1) / 2)), max(0, ceil(log2(rows * dims / GROUP_VALUES)))
    while functions:
        tables = HashTables(dims, functions, longest, grouped)
        hit = tables.probes(sample, MOST_PROBES)[0][query] == tables.buckets(near)[0][:, :, None]
        needed = np.sort(np.where(hit.any(2), hit.argmax(2), MOST_PROBES).min(1))
        probes = int(needed[ceil(RECALL * len(needed)) - 1]) + 1
        if probes <= MOST_PROBES:
            return tables, probes
        functions //= 2
    return HashTables(dims, 0, longest), 1


def _indexed(vectors: DataFrame, tables: HashTables) -> DataFrame:
    """Every vector once for each table, with its bucket and group."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, groups = tables.buckets(_matrix(batch["vector"]))
            for t in range(tables.tables):
                yield pa.record_batch({"group": groups[:, t], "bucket": buckets[:, t], "id": batch["id"], "vector": batch["vector"]})

    return vectors.mapInArrow(hashed, f"group bigint, bucket bigint, {VECTORS}")


def _probed(queries: DataFrame, tables: HashTables, probes: int) -> DataFrame:
    """Every query once for each group that holds some of its buckets, with those buckets."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                buckets, groups = tables.probes(_matrix(batch["vector"]), probes)
                rows = np.repeat(np.arange(len(buckets)), buckets[0].size)
                order = np.lexsort((groups.ravel(), rows))
                row, group = rows[order], groups.ravel()[order]
                first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (group[1:] != group[:-1])]))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), pa.array(buckets.ravel()[order]))
                taken = batch.take(pa.array(row[first]))
                yield pa.record_batch({"group": group[first], "buckets": lists, "id": taken["id"], "vector": taken["vector"]})

    return queries.mapInArrow(spread, f"group bigint, buckets array<bigint>, {VECTORS}")


def _compare(k: int):
    """Exact inner products of queries with the vectors in their buckets; the ``k`` best of each query go on."""

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.take(pa.array(np.argsort(vectors["bucket"].to_numpy(), kind="stable")))
            bucket, ids, right, left = vectors["bucket"].to_numpy(), vectors["id"].to_numpy(), _matrix(vectors["vector"]), _matrix(queries["vector"])
            lists = queries["buckets"].combine_chunks()
            probed = lists.flatten().to_numpy()
            order = np.argsort(probed, kind="stable")
            rows = np.repeat(np.arange(len(left)), lists.value_lengths().to_numpy())[order]
            names, begins = np.unique(bucket, return_index=True)
            froms, tos = np.searchsorted(probed[order], names), np.searchsorted(probed[order], names, "right")
            least, new, size = np.full(len(left), -np.inf), [kept], 0
            for begin, end, a, b in zip(begins, np.append(begins[1:], len(bucket)), froms, tos, strict=True):
                for start in range(a, b, max(1, 2_000_000 // (end - begin))):
                    who = rows[start : min(b, start + max(1, 2_000_000 // (end - begin)))]
                    scores = left[who] @ right[begin:end].T
                    i, j = np.nonzero(scores >= least[who, None])
                    new.append([who[i], begin + j, scores[i, j]])
                    size += len(i)
                    if size > 500_000:
                        kept, size = _merge(new, ids, k), 0
                        new = [kept]
                        q, n = np.unique(kept[0], return_counts=True)
                        least[q[n == k]] = np.minimum.reduceat(kept[2], np.cumsum(n) - n)[n == k]
            kept = _merge(new, ids, k)
            kept = [queries["id"].to_numpy()[kept[0]], ids[kept[1]], kept[2]]
        return pa.table(dict(zip(("query", "id", "score"), kept, strict=True)))

    return compare


def _merge(parts: list[list[np.ndarray]], ids: np.ndarray, k: int) -> list[np.ndarray]:
    query, row, score = (np.concatenate(p) for p in zip(*parts, strict=True))
    best = _best(query, ids[row], score, k)
    return [query[best], row[best], score[best]]


def _split_large(vectors: DataFrame, queries: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Deals the vectors of groups far over ``rows`` over several parts; the group's queries go to each part."""
    large = vectors.groupBy("group").count().where(F.col("count") > 2 * rows)
    large = large.select("group", F.ceil(F.col("count") / rows).alias("parts")).checkpoint()
    if large.isEmpty():
        return vectors.withColumn("part", F.lit(0).cast("bigint")), queries.withColumn("part", F.lit(0).cast("bigint"))
    parts = F.coalesce("parts", F.lit(1))
    return (
        vectors.join(large, "group", "left").withColumn("part", F.pmod(F.xxhash64("id"), parts)).drop("parts"),
        queries.join(large, "group", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("parts"),
    )


def _usable(df: DataFrame) -> DataFrame:
    """Distinct ids and vectors; vectors that are null, zero or not finite in some component are left out."""
    rows = df.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return rows.where(finite & F.exists("vector", lambda x: x != 0)).distinct()


def nearest_vectors(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``index`` found nearest to each of ``queries`` (both ``vec_id``, ``embedding``), itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner product
    in double precision; ties go to the smaller ``vec_id``. Which rows are compared is up to
    the hash tables. The number of buckets that are probed is set by the exact neighbours of
    ``SAMPLE`` queries, so that ``RECALL`` of them are found, whatever the data.

    Equal vectors are hashed and compared once, however many there are. A query with fewer
    than ``k`` other rows gets them all. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows without id or with another length than
    most vectors have. Repeated rows count once, other columns are ignored, and an empty
    table on either side gives no rows.
    """
    spark = index.sparkSession
    ensure_checkpoint_dir(spark)
    result = "query_id bigint, rank int, vec_id bigint, score double"
    index, queries = _usable(index), _usable(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    lengths = index.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    most = lengths.orderBy(F.desc("rows"), "dims").first()
    queries = queries.where(F.size("vector") == (most.dims if most else 0)).checkpoint()
    if queries.isEmpty():
        return spark.createDataFrame([], result)
    # k + 1 ids of equal vectors are enough for any answer, the query's own among them
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = index.where(F.size("vector") == most.dims).withColumn("place", place).where(F.col("place") <= k + 1)
    copies = copies.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")).checkpoint()
    asked = queries.groupBy("vector").agg(F.min("id").alias("id")).checkpoint()

    vectors = copies.select("id", "vector")
    tables, probes = _fit(vectors, asked.select("id", "vector"), most.rows, most.dims, most.longest, k)
    right, left = _split_large(_indexed(vectors, tables), _probed(asked.select("id", "vector"), tables, probes), ceil(GROUP_VALUES / most.dims))
    pairs = left.groupBy("group", "part").cogroup(right.groupBy("group", "part")).applyInArrow(_compare(k + 1), "query bigint, id bigint, score double")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    pairs = pairs.groupBy("query", "id").agg(F.max("score").alias("score"))
    pairs = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    pairs = pairs.join(copies.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
    pairs = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    lists = pairs.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
    answers = queries.join(asked.select("vector", F.col("id").alias("query")), "vector").join(lists, "query")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)
    ranked = answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "x"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias("vec_id"), "x.score")
