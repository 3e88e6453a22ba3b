"""Compressed token files: canonical length-limited Huffman codes in independent blocks."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordergrid.llm.columns import add_columns

LONGEST_CODE = 20
#: Ids between two bit-offset checkpoints; a decoder starts at each of them at once.
CHECKPOINT = 256
BLOCK_IDS = 1_000_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Best code length of each id with a count, none over ``longest``, by merging packages of coins."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    weights, levels = leaves, []
    for _ in range(longest - 1):
        even = len(weights) // 2 * 2
        merged = np.concatenate([leaves, weights[:even:2] + weights[1:even:2]])
        place = np.argsort(merged, kind="stable")
        levels.append(place < len(leaves))
        weights = merged[place]
    take = 2 * len(order) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    lengths[order[:take]] += 1
    return lengths


class Codebook:
    """Canonical codes: shorter first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.codes = lengths, np.zeros(len(lengths), np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        widths = 1 << (LONGEST_CODE - lengths[order])
        starts = np.cumsum(widths) - widths
        self.codes[order] = starts >> (LONGEST_CODE - lengths[order])
        self.symbols = np.zeros(1 << LONGEST_CODE, np.int32)
        self.symbols[: int(widths.sum())] = np.repeat(order, widths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit offset of every ``CHECKPOINT``-th of them."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        at = ends - sizes
        out = np.zeros((int(ends[-1]) if len(ids) else 0) // 8 + 5, np.int64)
        shifted = self.codes[ids] << (32 - sizes - (at & 7))
        for k in range(4):
            out += np.bincount((at >> 3) + k, shifted >> (24 - 8 * k) & 255, len(out)).astype(np.int64)
        return out.astype(np.uint8).tobytes(), at[::CHECKPOINT]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        data = np.frombuffer(bits, np.uint8).astype(np.int64)
        at, out = checkpoints.astype(np.int64), np.zeros((len(checkpoints), CHECKPOINT), np.int32)
        for step in range(CHECKPOINT if len(at) else 0):
            byte = np.minimum(at >> 3, len(data) - 4)
            window = data[byte] << 24 | data[byte + 1] << 16 | data[byte + 2] << 8 | data[byte + 3]
            ids = self.symbols[window >> (32 - LONGEST_CODE - (at & 7)) & ((1 << LONGEST_CODE) - 1)]
            out[:, step] = ids
            at = at + self.lengths[ids]
        return out.reshape(-1)[:n]


#: Marks other than apostrophes between a letter or digit and white space: tokenizers part them from the word anyway.
#: In lower case, the letter U+0130 ends with a mark of its own that belongs to those after it.
MARKS = r"([^\PL\x{130}]|\pN)([^\pL\pN\pM\s'<|>]+)(\s|$)"
#: Remembered words, and letter runs that go to the tokenizer as one text.
MOST_WORDS, JOINED_WORDS = 400_000, 500


class WordEncoder:
    """Encodes each distinct word once, for tokenizers that drop white space and part words from marks."""

    def __init__(self, definition: str):
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for piece, i in vocabulary.items() if suffix and piece.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Runs of letters are encoded many at a time; the pieces that end a word show where each one's ids end."""
        for start in range(0, len(words), JOINED_WORDS):
            some = words[start : start + JOINED_WORDS]
            joined = self._ids([" ".join(some)])[0]
            ends = ((np.flatnonzero(self.is_last[np.frombuffer(joined, self.dtype)]) + 1) * self.dtype.itemsize).tolist()
            if len(ends) == len(some):
                self.known.update(zip(some, (joined[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
            else:  # lower case turned a letter into several characters, or the tokenizer marks no ends
                self.known.update(zip(some, self._ids(some), strict=True))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of whole texts in a row, and where each text's ids start and end."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        whole = pc.replace_substring(pa.array(texts, pa.binary()).cast(pa.string()), "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(whole, MARKS, r"\1 \2\3"), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        self._learn([w for w in new if w.isalpha()])
        others = [w for w in new if not w.isalpha()]
        self.known.update(zip(others, self._ids(others), strict=True))
        pieces = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.dtype.itemsize
        pool, starts = np.frombuffer(b"".join(pieces), self.dtype), np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        edges = np.cumsum(np.r_[0, lengths])
        ids = pool[np.repeat((starts[which] - edges[:-1]).astype(np.int32), lengths) + np.arange(edges[-1], dtype=np.int32)]
        return ids, edges[words.offsets.to_numpy()]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def id_type(vocabulary: int) -> str:
    """How ids below ``vocabulary`` are kept in binary columns: 2 bytes each if they fit, else 4."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``docs`` with ``ids``, each text's ids and ``end_id`` as binary (``id_type``); null is an empty text."""

    def encode(texts: list[bytes]) -> list:
        encoder = _encoder(definition)
        ids, edges = encoder.encode(texts)
        closed = np.insert(ids, edges[1:], end_id)
        offsets = (edges + np.arange(len(edges))) * encoder.dtype.itemsize
        return [pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(closed)])]

    return add_columns(docs, "text", {"ids": "binary"}, encode, megabytes=8)


def write_token_blocks(tokens: DataFrame, path: str, vocabulary: int) -> Codebook:
    """Writes ``doc_id`` and binary ``ids`` (``id_type(vocabulary)``) to ``path`` in ascending order of ``doc_id`` (null first) and returns the code book.

    ``path`` gets Parquet files in two folders. ``blocks`` has one row per block
    of whole documents: its part, the ids before it in that part, document ids
    and lengths, bits and checkpoints. ``codes`` has the code length of each id.
    Repeated documents are kept as often as they occur; without any, the files are empty.
    """
    spark, dtype = tokens.sparkSession, np.dtype(id_type(vocabulary))

    def flat(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of binary rows in a row, and the number of each row's."""
        offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
        data = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(ids) else np.zeros(0, np.uint8)
        return np.ascontiguousarray(data).view(dtype), np.diff(offsets) // dtype.itemsize

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(flat(batch["ids"])[0], minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    lengths = code_lengths(counts)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    book = Codebook(lengths)
    shared = spark.sparkContext.broadcast(lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, before, pending, size = Codebook(shared.value), 0, [], 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(pending).combine_chunks()
            ids, sizes = flat(pa.concat_arrays(table["ids"].chunks))
            bits, checkpoints = book.encode(ids)
            columns = {"part": table["part"][0].as_py(), "before": before, "doc_ids": table["doc_id"].to_pylist(), "sizes": sizes.tolist(), "bits": bits, "checkpoints": checkpoints.tolist()}
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(columns.values(), types, strict=True)], list(columns))

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                pending.append(batch.slice(start, 500))
                size += int(flat(pending[-1]["ids"])[1].sum())
                if size >= BLOCK_IDS:
                    yield flush()
                    before, pending, size = before + size, [], 0
        if pending:
            yield flush()

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    kinds = "part int, before bigint, doc_ids array<bigint>, sizes array<bigint>, bits binary, checkpoints array<bigint>"
    ordered.mapInArrow(pack, kinds).write.parquet(f"{path}/blocks")
    return book


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``ids`` and their ``ids_crc32`` from files of ``write_token_blocks``."""
    blocks = spark.read.parquet(f"{path}/blocks")
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max([0, *(r.id for r in codes)]) + 1, np.int64)
    for row in codes:
        lengths[row.id] = row.bits
    shared = spark.sparkContext.broadcast(lengths)
    ends = F.col("before") + F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n)
    totals = blocks.select("part", ends.alias("n")).groupBy("part").agg(F.max("n").alias("n")).collect()
    before, begins = 0, {}
    for row in sorted(totals):
        begins[row.part] = before
        before += row.n
    starts = spark.sparkContext.broadcast(begins)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                edges = np.cumsum([0, *row["sizes"]])
                ids = book.decode(row["bits"], np.array(row["checkpoints"]), int(edges[-1]))
                start = edges[:-1] + starts.value[row["part"]] + row["before"]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(start, pa.int64()), lists, pa.array(sums, pa.int64())], ["doc_id", "start", "ids", "ids_crc32"])

    return blocks.select("part", "before", "doc_ids", "sizes", "bits", "checkpoints").mapInArrow(unpack, "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint")
