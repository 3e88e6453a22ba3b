"""Ranked lexical search: the best documents for each query text, found by the Best Position Algorithm."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergrid.llm.columns import add_columns
from ordergrid.session import state_dir

#: What a term is made of: digits, letters and everything beyond ASCII. Of the letters, A-Z alone are folded.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Different terms of the queries that are searched for in one pass over the documents.
BLOCK_TERMS = 200_000
#: Term occurrences whose impact lists a task holds at once.
BLOCK_POSTINGS = 1_500_000


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class ImpactLists:
    """The postings of one block of documents: by document, and for each term from the highest impact down."""

    def __init__(self, documents: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.documents, self.terms, self.impacts = documents, terms, impacts
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.owners = np.repeat(np.arange(len(documents)), sizes)
        self.listed = np.lexsort((-impacts, terms))
        self.places = np.empty(len(terms), np.int64)
        self.places[self.listed] = np.arange(len(terms))
        self.lists = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=vocabulary))])

    def search(self, query: dict[int, int], best: np.ndarray, k: int) -> np.ndarray:
        """``best`` (rows of negative score and document, lowest first) after this block.

        ``query`` maps terms to repeats. All lists are read from the top. Every document met
        is looked up in all lists at once, which also marks its positions there as seen. No
        other document can beat the sum of the impacts at the first unseen positions, so the
        search ends when that sum is strictly below the k-th score.
        """
        wanted = np.array([t for t in query if self.lists[t] < self.lists[t + 1]], np.int64)
        if not len(wanted):
            return best
        repeats = np.zeros(len(self.lists), np.int64)
        repeats[wanted] = [query[t] for t in wanted]
        seen, met = np.zeros(len(self.terms) + 1, bool), np.zeros(len(self.documents), bool)
        at, ends, step = self.lists[wanted], self.lists[wanted + 1], 16
        while len(at):
            if len(best) == k and (self.impacts[self.listed[at]] * repeats[wanted]).sum() < -best[-1, 0]:
                break
            read = np.concatenate([self.listed[a : min(a + step, e)] for a, e in zip(at, ends, strict=True)])
            found = np.unique(self.owners[read])
            found = found[~met[found]]
            met[found] = True
            sizes = self.sizes[found]
            postings = np.repeat(self.starts[found] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            times = repeats[self.terms[postings]]
            seen[self.places[postings[times > 0]]] = True
            scores = np.add.reduceat(self.impacts[postings] * times, np.cumsum(sizes) - sizes) if len(found) else np.zeros(0, np.int64)
            good = scores > 0 if len(best) < k else scores >= -best[-1, 0]
            if good.any():
                best = np.concatenate([best, np.stack([-scores[good], self.documents[found[good]]], 1)])
                best = best[np.lexsort((best[:, 1], best[:, 0]))[:k]]
            at = np.array([a + (int(np.argmin(s)) if not (s := seen[a:e]).all() else e - a) for a, e in zip(at, ends, strict=True)], np.int64)
            live = at < ends
            at, ends, wanted, step = at[live], ends[live], wanted[live], step * 2
        return best


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Queries as (id, repeats of each term), in blocks of about ``BLOCK_TERMS`` different terms."""
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = Counter(terms_of((row.text or "").encode()))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((row.item_id, terms))
            size += len(terms)
    if block:
        yield block


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms, and the query terms of each document with their counts."""

    def count(texts: list[bytes]) -> list[list]:
        lengths, terms, counts = [], [], []
        for text in texts:
            words = terms_of(text)
            found, times = np.unique(np.array([n for n in map(numbers.get, words) if n is not None], np.int32), return_counts=True)
            lengths.append(len(words))
            terms.append(found)
            counts.append(times.astype(np.int32))
        return [lengths, terms, counts]

    counted = add_columns(docs.select("doc_id", "text"), "text", {"n_terms": "bigint", "terms": "array<int>", "counts": "array<int>"}, count)
    return counted.drop("text").where("n_terms > 0")


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _search(spark: SparkSession, docs: DataFrame, block: list[tuple[object, Counter]], k: int) -> DataFrame:
    """The ``k`` best documents of each query of a block, by its place in the block."""
    numbers: dict[bytes, int] = {}
    queries = [{numbers.setdefault(t, len(numbers)): n for t, n in terms.items()} for _, terms in block]
    folder = state_dir(spark, "postings")
    _counted(docs, numbers).write.parquet(folder)
    counted = spark.read.parquet(folder)
    total = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row.term] = np.floor(1000 * np.log((2 * total.documents + 2) / (2 * row["count"] + 1)))

    def impacts(table: pa.Table) -> ImpactLists:
        sizes = table["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        terms, counts = _flat(table["terms"]), _flat(table["counts"])
        lengths = 25 + 75 * table["n_terms"].to_numpy() * total.documents // total.terms
        impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(lengths, sizes)))
        return ImpactLists(table["doc_id"].to_numpy(), sizes, terms, impact, len(numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in queries]
        pending, size = [], 0

        def finish() -> None:
            lists = impacts(pa.Table.from_batches(pending))
            for i, query in enumerate(queries):
                best[i] = lists.search(query, best[i], k)
            pending.clear()

        for batch in batches:
            step = max(1, batch.num_rows * BLOCK_POSTINGS // max(4 * len(batch["terms"].flatten()), 1))
            for start in range(0, batch.num_rows, step):
                pending.append(batch.slice(start, step))
                size += len(pending[-1]["terms"].flatten())
                if size >= BLOCK_POSTINGS:
                    finish()
                    size = 0
        if pending:
            finish()
        rows = np.concatenate(best) if best else np.zeros((0, 2), np.int64)
        place = np.repeat(np.arange(len(best)), [len(b) for b in best])
        yield pa.record_batch({"place": place, "doc_id": rows[:, 1], "score": -rows[:, 0]})

    found = counted.where("size(terms) > 0").mapInArrow(run, "place bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best ``docs`` for each text of ``items``.

    A term counts by its rarity and by its saturating share of the document. Documents
    (``doc_id``, ``text``) stay where they are: each task searches its own impact lists and
    hands on ``k`` rows a query. Queries (``item_id``, ``text``) run in blocks of bounded
    size, each in one pass over the documents.

    Equal scores go by ascending ``doc_id``. Null and blank texts find nothing and are never
    found; rows without ``doc_id`` are left out. A repeated document is ranked as often as
    it occurs, a repeated query once; two texts under one ``item_id`` are ranked apart.
    Other columns are ignored. An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    for block in _query_blocks(items.select("item_id", "text").distinct()):
        places = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"place bigint, item_id {kind}")
        found = _search(spark, docs, block, k).join(places, "place")
        result = result.union(found.select("item_id", "rank", "doc_id", "score"))
    return result
