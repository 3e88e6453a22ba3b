"""SentencePiece ids with the place of every piece in the original text, and back."""

from __future__ import annotations

import os
import struct
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ordergrid.llm.columns import add_columns

BLANK = "▁".encode()


class CharacterMap:
    """The model's compiled rewriting rules: a double-array trie of prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes]:
        """Length of the longest rule that applies at ``start``, and what it puts there; else one character as it is."""
        best, node = None, 0
        if self.units:
            unit = self.units[0]
            node = (unit >> 10) << ((unit & 512) >> 6)
            for i in range(start, len(text)):
                node ^= text[i]
                unit = self.units[node]
                if unit & 0x800000FF != text[i]:
                    break
                node ^= (unit >> 10) << ((unit & 512) >> 6)
                if unit & 256:
                    best = i + 1 - start, self.units[node] & 0x7FFFFFFF
        if best:
            return best[0], self.replacements[best[1] : self.replacements.index(0, best[1])]
        end = start + 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        return end - start, text[start:end]


class PieceCodec:
    """Encodes as the library does and maps each piece to the bytes it came from."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("piece offsets need a model with byte fallback")
        self.rules, self.map = proto.normalizer_spec, CharacterMap(proto.normalizer_spec.precompiled_charsmap)
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])

    def source(self, text: bytes) -> np.ndarray:
        """For each byte of the normalised text, and its end, the offset in ``text`` it came from."""
        trim = self.rules.remove_extra_whitespaces
        blank = len(BLANK) if self.rules.escape_whitespaces else 1
        if not self.map.units and not trim:
            widths = np.where(np.frombuffer(text, np.uint8) == 32, blank, 1)
            body = np.repeat(np.arange(len(text)), widths)
        else:
            at, offsets, after_blank = 0, [], trim
            while at < len(text):
                size, new = self.map.longest(text, at)
                for b in new:
                    if not (b == 32 and after_blank):
                        offsets += [at] * (blank if b == 32 else 1)
                    after_blank = trim and b == 32
                at += size
            if trim and after_blank and offsets:
                offsets = offsets[:-blank]
            body = np.array(offsets, np.int64)
        prefix = np.full(blank if self.rules.add_dummy_prefix and len(body) else 0, body[0] if len(body) else 0)
        return np.concatenate([prefix, body, [len(text)]]).astype(np.int32)

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[np.ndarray], list[np.ndarray]]:
        """Ids, and the start and end byte of each piece."""
        ids = self.library.encode([t.decode() for t in texts], num_threads=1)
        starts, ends = [], []
        for text, row in zip(texts, ids, strict=True):
            source, edges = self.source(text), np.r_[0, np.cumsum(self.sizes[row])] if row else np.zeros(1, int)
            places = source[np.minimum(edges, len(source) - 1)]
            starts.append(places[:-1])
            ends.append(places[1:])
        return ids, starts, ends


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's content; by default that of the 32k piece model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids``, ``piece_starts`` and ``piece_ends`` (bytes of ``text``), and with ``decoded`` if asked for.

    The whole text is encoded without begin or end marks. Null is taken as an
    empty text, which has no ids.
    """
    kinds = {"ids": "array<int>", "piece_starts": "array<int>", "piece_ends": "array<int>"} | ({"decoded": "string"} if decode else {})

    def encode(texts: list[bytes]) -> list:
        codec = _codec(model)
        ids, starts, ends = codec.encode(texts)
        offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        flat = [np.fromiter((i for row in ids for i in row), np.int32), np.concatenate(starts), np.concatenate(ends)]
        out = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in flat]
        return [*out, codec.library.decode(ids, num_threads=1)] if decode else out

    return add_columns(docs, "text", kinds, encode, megabytes=2)
