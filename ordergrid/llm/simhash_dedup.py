"""Near-duplicate documents by SimHash, found by covering fingerprints with anchor points.

The anchors are the code words of two perfect Golay codes, each on 23 bits of
the fingerprint. Every 23-bit word lies within 3 bits of exactly one code word.
A fingerprint is at home at its nearest anchor and is copied to each anchor
that lies within the covering radius plus the allowed distance, so two
fingerprints within that distance always meet at both their homes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrid.llm.columns import add_columns
from ordergrid.llm.components import connected_components
from ordergrid.session import ensure_checkpoint_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
GOLAY_POLYNOMIAL, WORD_BITS, RADIUS = 0b101011100011, 23, 3
#: Runs up to this length are compared pair by pair, longer ones by looking up each neighbour.
PAIRWISE_RUN = 1024
#: A fingerprint is common if it holds more than one in so many rows, so fewer than this many are.
COMMON = 1000


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number: the majority of each bit over all shingle hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed=42) for s in shingles), dtype=">u8", count=len(words) - k + 1)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def with_simhash(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with bigint ``simhash``; null and blank texts get zero."""
    return add_columns(docs, text, {"simhash": "bigint"}, lambda texts: [[simhash(t, shingle_words) for t in texts]])


@cache
def _code_offsets(distance: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Syndromes of single bytes, and per excess distance the offsets from a word to its code words by syndrome (-1: none)."""
    unit = []
    for i in range(24):
        r = 1 << i
        for j in range(i, 10, -1):
            if r >> j & 1:
                r ^= GOLAY_POLYNOMIAL << (j - 11)
        unit.append(r)
    by_byte = np.zeros((3, 256), np.int64)
    for k in range(3):
        for value in range(256):
            for i in range(8):
                if value >> i & 1:
                    by_byte[k, value] ^= unit[8 * k + i]
    tables = []
    for excess in range(distance + 1):
        found: list[list[int]] = [[] for _ in range(2048)]
        for weight in range(RADIUS + 1) if excess == 0 else [RADIUS + excess]:
            for bits in combinations(range(WORD_BITS), weight):
                syndrome = 0
                for b in bits:
                    syndrome ^= unit[b]
                found[syndrome].append(sum(1 << b for b in bits))
        table = np.full((2048, max(map(len, found))), -1, np.int64)
        for s, offsets in enumerate(found):
            table[s, : len(offsets)] = offsets
        tables.append(table)
    return by_byte, tables


def anchors(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, fingerprint and whether the fingerprint is at home there, for every anchor in reach."""
    by_byte, tables = _code_offsets(distance)
    words = [fingerprints & 0x7FFFFF, fingerprints >> WORD_BITS & 0x7FFFFF]
    syndromes = [by_byte[0][w & 255] ^ by_byte[1][w >> 8 & 255] ^ by_byte[2][w >> 16] for w in words]
    out = []
    for a in range(distance + 1):
        for b in range(distance + 1 - a):
            first, second = tables[a][syndromes[0]][:, :, None], tables[b][syndromes[1]][:, None, :]
            row, i, j = np.nonzero((first >= 0) & (second >= 0))
            key = (words[0][row] ^ first[row, i, 0]) | (words[1][row] ^ second[row, 0, j]) << WORD_BITS
            out.append((key, fingerprints[row], np.full(len(row), a + b == 0)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join each node to the smallest node it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _close_pairs(anchor: np.ndarray, fingerprint: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked fingerprints in runs of equal anchors; those at home come first in a run."""
    left, right = [], []
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    lengths = np.diff(np.r_[starts, len(anchor)])
    for start, n in zip(starts[lengths > PAIRWISE_RUN], lengths[lengths > PAIRWISE_RUN], strict=True):
        run = np.unique(fingerprint[start : start + n])
        for size in range(1, distance + 1):
            for bits in combinations(range(64), size):
                near = run ^ np.array(sum(1 << b for b in bits), np.uint64).view(np.int64)
                at = np.minimum(np.searchsorted(run, near), len(run) - 1)
                hit = (run[at] == near) & (near > run)
                left.append(run[hit])
                right.append(near[hit])
    i, step = np.flatnonzero(home & (np.repeat(lengths, lengths) <= PAIRWISE_RUN)), 1
    while True:
        i = i[i + step < len(anchor)]
        i = i[anchor[i + step] == anchor[i]]
        if not len(i):
            break
        near = np.bitwise_count((fingerprint[i] ^ fingerprint[i + step]).view(np.uint64)) <= distance
        left.append(fingerprint[i[near]])
        right.append(fingerprint[i[near] + step])
        step += 1
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Edges ``(u, v)`` that connect all distinct values of ``simhash`` linked by ``distance`` bits or fewer.

    A group of near copies yields a spanning forest from each task, not all its pairs.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                values = batch.slice(start, 2000)["simhash"].to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in anchors(values, distance)], ["anchor", "simhash", "home"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []
        edges = (np.empty(0, np.int64), np.empty(0, np.int64))

        def compare(rows: tuple) -> tuple:
            a, b = _close_pairs(*rows, distance)
            return spanning_edges(np.concatenate([edges[0], a]), np.concatenate([edges[1], b])) if len(a) else edges

        for batch in batches:
            rows = tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("anchor", "simhash", "home"))
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if last or (pending and pending[0][0][0] != rows[0][0]):
                done = [*pending, tuple(x[:last] for x in rows)]
                edges = compare(tuple(np.concatenate(x) for x in zip(*done, strict=True)))
                pending = []
            pending.append(tuple(x[last:] for x in rows))
        if pending:
            edges = compare(tuple(np.concatenate(x) for x in zip(*pending, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in edges], ["u", "v"])

    spreaded = fingerprints.select("simhash").distinct().mapInArrow(spread, "anchor bigint, simhash bigint, home boolean")
    by_anchor = spreaded.repartition("anchor").sortWithinPartitions("anchor", F.desc("home"))
    return by_anchor.mapInArrow(link, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``simhash`` and ``component_id``, the smallest id among its near copies.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits, and links chain. Documents without words share the zero fingerprint.
    Rows that repeat an id are kept; a null id never becomes a component's id
    unless the whole component has none. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_simhash(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash").checkpoint()
    first = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    linked = connected_components(fingerprint_links(first, distance)).withColumnRenamed("node", "simhash")
    lowest = linked.join(first, "simhash").groupBy("component").agg(F.min("first_id").alias("lowest"))
    labels = first.join(linked.join(lowest, "component"), "simhash", "left").select("simhash", F.coalesce("lowest", "first_id").alias("component_id"), "rows")
    labels = labels.checkpoint()
    # rows of common fingerprints stay where they are, so that none of these fills a task of its own
    common = F.broadcast(labels.where(F.col("rows") * COMMON > marked.count()).drop("rows"))
    others = marked.join(common, "simhash", "left_anti").join(labels.drop("rows"), "simhash")
    return marked.join(common, "simhash").unionByName(others).select("doc_id", "simhash", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group, one row with the smallest id stays, and so do rows without an id.

    Rows are told apart by a key of their own, as ids may repeat.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.withColumn("__row", F.monotonically_increasing_id()).checkpoint()  # keys must not change between the two reads
    keys = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row").alias("doc_id"), "text")
    copies = near_duplicates(keys, shingle_words, distance).where("component_id.__row <> doc_id.__row and not doc_id.unnamed")
    return rows.join(copies.select("doc_id.__row"), "__row", "left_anti").select(docs.columns)
