"""Finding benchmark passages in documents with a compressed index per shard of text."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrid.llm.columns import SPAN, add_columns
from ordergrid.llm.phrase_index import PhraseIndex

#: Keeps ASCII digits, letters (lower-cased) and everything beyond ASCII; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
FOREIGN = 1


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Passages:
    """The windows of a block of benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
        for name, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + FOREIGN + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[i : i + window])].add(number[name])
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.groups = [(n, np.array(p), [np.array(sorted(owners[x])) for x in p]) for n, p in by_length.items()]


def search_shard(texts: list[bytes], passages: Passages) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
    """Per text: its number of words, the merged spans of words inside benchmark windows, and the items met.

    Equal texts are indexed once. Words that no item has can't be part of a
    match, so each run of them is indexed as one mark.
    """
    place = {t: i for i, t in enumerate(dict.fromkeys(texts))}
    get, lengths, parts = passages.numbers.get, [], []
    for text in place:
        words = words_of(text)
        lengths.append(len(words))
        parts.append(np.fromiter((get(w, FOREIGN) for w in words), np.int64, len(words)))
        parts.append(np.array([FOREIGN]))
    symbols = np.concatenate(parts)
    kept = np.flatnonzero((symbols != FOREIGN) | np.r_[True, symbols[:-1] != FOREIGN])
    begins = np.cumsum([0, *(n + 1 for n in lengths)])
    spans: list[list[tuple[int, int]]] = [[] for _ in lengths]
    items: list[list[str]] = [[] for _ in lengths]
    marks, met = np.zeros(len(symbols) + 1, np.int64), []
    if len(kept) > 1 and passages.groups:
        # numbers beyond the texts' largest can't be searched for: let the index know them all
        index = PhraseIndex(np.r_[symbols[kept], len(passages.numbers) + FOREIGN])
        for length, phrases, owners in passages.groups:
            which, at = index.find(phrases)
            inside = at + length <= len(kept)
            which, at = which[inside], kept[at[inside]]
            np.add.at(marks, at, 1)
            np.add.at(marks, at + length, -1)
            text = np.searchsorted(begins, at, side="right") - 1
            for phrase, t in np.unique(np.stack([which, text], axis=1), axis=0):
                met.append(np.stack([np.full(len(owners[phrase]), t), owners[phrase]], axis=1))
    if met:
        for t, item in np.unique(np.concatenate(met), axis=0):
            items[t].append(passages.names[item])
        edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(marks) > 0, 0]))
        for start, end in edges.reshape(-1, 2):
            t = int(np.searchsorted(begins, start, side="right")) - 1
            spans[t].append((int(start - begins[t]), int(end - begins[t])))
    at = [place[t] for t in texts]
    return [lengths[i] for i in at], [spans[i] for i in at], [items[i] for i in at]


def _merge(old: list[tuple[int, int]], new: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted([*old, *new]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_megabytes: float = 16, shard_megabytes: float = 6) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word ranges inside benchmark windows), ``hit_items`` and ``n_hit``.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter item. The benchmark is searched in blocks of bounded size, each
    against all documents and without a shuffle. Null or blank texts have no
    words; null or blank items have no windows; an item without an id counts
    under the empty name.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size / (block_megabytes * 1e6)) + 1
    out = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Passages([(r.name, r.text.encode()) for r in rows], window))

        def search(texts: list[bytes], shared=shared) -> list:
            lengths, spans, names = search_shard(texts, shared.value)
            return [lengths, pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(SPAN)), names]

        fields = {"n_words": "bigint", f"__spans{block}": "array<struct<start:int,end:int>>", f"__items{block}": "array<string>"}
        out = add_columns(out, "text", fields, search, shard_megabytes)
    spans, names = [F.array_sort(F.flatten(F.array(*[f"__{kind}{b}" for b in range(blocks)]))) for kind in ("spans", "items")]
    if blocks > 1:
        merge = F.udf(lambda s: _merge([], s), "array<struct<start:int,end:int>>")
        spans = F.when(F.size(spans) > 1, merge(spans)).otherwise(spans)
    return (
        out.withColumns({"hit_spans": spans, "hit_items": F.array_distinct(names)})
        .drop(*[f"__{kind}{b}" for kind in ("spans", "items") for b in range(blocks)])
        .withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]))
    )


def is_contaminated(share_percent: int = 5):
    """Whether at least ``share_percent`` of a searched document's words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= share_percent * F.col("n_words"))
