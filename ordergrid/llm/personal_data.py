"""Personal data in text: exact patterns, joined by spans that a semi-Markov conditional random field adds."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrid.llm.columns import add_columns

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words with a digit or an at sign, with the blanks and short marks between them.
REGION = re.compile(r"(?<!\S)(?=\S*[0-9@])\S++(?: (?=\S*[0-9@])\S++)*+")
PIECE = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)
#: Longest span in pieces.
LONGEST = 20

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans by the fixed patterns, each kind on its own, in order of kind and start."""
    found: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


@lru_cache(maxsize=50_000)
def span_features(span: str, before: str, after: str) -> tuple[str, ...]:
    """What a whole candidate span looks like, and the characters beside it."""
    digits = re.sub("[^0-9]", "", span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "0", span))
    return (
        "any",
        f"digits {min(len(digits), 20)}",
        f"shape {shape}" if len(shape) < 16 else "long shape",
        f"luhn {len(digits) > 12 and passes_luhn(digits)}",
        f"mail {DOMAIN.search(span) is not None}",
        f"starts {shape[0]}, ends {shape[-1]}",
        f"joined before {before.isalnum() or before in '.-+@'}",
        f"joined after {after.isalnum() or after == '@'}",
        f"bytes {re.fullmatch('[0-9]{1,3}([.][0-9]{1,3}){3}', span) is not None and all(int(x) < 256 for x in span.split('.'))}",
    )


class SpanField:
    """Scores segmentations of a region into typed spans of at most ``LONGEST`` pieces and single outside pieces."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def candidates(self, region: str) -> tuple[list[int], list[tuple[int, int, str, tuple[str, ...]]]]:
        """Piece edges, and possible spans as (first edge, last edge, kind, features), ordered by last edge."""
        edges = [0, *(m.end() for m in PIECE.finditer(region))]
        out = []
        for j in range(1, len(edges)):
            if not region[edges[j] - 1].isalnum():
                continue
            for i in range(max(0, j - LONGEST), j):
                span = region[edges[i] : edges[j]]
                if (span[0].isalnum() or span[0] in "+(") and len(span) > 6 and re.search("[0-9@]", span):
                    features = span_features(span, region[edges[i] - 1 : edges[i]] or " ", region[edges[j] : edges[j] + 1] or " ")
                    out += [(i, j, kind, features) for kind in KINDS]
        return edges, out

    def score(self, kind: str, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def best(self, region: str) -> list[Span]:
        """The most probable spans, their borders and kinds chosen together."""
        edges, spans = self.candidates(region)
        total, back, at = [0.0] * len(edges), [None] * len(edges), 0
        for j in range(1, len(edges)):
            total[j] = total[j - 1]
            while at < len(spans) and spans[at][1] == j:
                i, _, kind, features = spans[at]
                score = total[i] + self.score(kind, features)
                if score > total[j]:
                    total[j], back[j] = score, (i, kind)
                at += 1
        out, j = [], len(edges) - 1
        while j > 0:
            if back[j]:
                out.append((back[j][1], edges[back[j][0]], edges[j]))
                j = back[j][0]
            else:
                j -= 1
        return out[::-1]

    def fit(self, regions: list[str], epochs: int = 6, rate: float = 0.3, penalty: float = 1e-4) -> SpanField:
        """Raises the likelihood of the fixed patterns' spans, by gradients from forward and backward sums."""
        squares: dict[tuple[str, str], float] = {}
        prepared = [(*self.candidates(r), {(s, e, k) for k, s, e in pattern_spans(r)}) for r in regions]
        for _ in range(epochs):
            for edges, spans, truth in prepared:
                scores = [self.score(kind, features) for _, _, kind, features in spans]
                forward, backward = np.full(len(edges), -np.inf), np.full(len(edges), -np.inf)
                forward[0] = backward[-1] = 0
                at = 0
                for j in range(1, len(edges)):
                    forward[j] = forward[j - 1]
                    while at < len(spans) and spans[at][1] == j:
                        forward[j] = np.logaddexp(forward[j], forward[spans[at][0]] + scores[at])
                        at += 1
                at = len(spans) - 1
                for j in range(len(edges) - 1, 0, -1):
                    backward[j - 1] = np.logaddexp(backward[j - 1], backward[j])
                    while at >= 0 and spans[at][1] == j:
                        i = spans[at][0]
                        backward[i] = np.logaddexp(backward[i], backward[j] + scores[at])
                        at -= 1
                for (i, j, kind, features), score in zip(spans, scores, strict=True):
                    expected = np.exp(forward[i] + score + backward[j] - forward[-1])
                    gradient = ((edges[i], edges[j], kind) in truth) - expected
                    if abs(gradient) > 1e-3:
                        for f in features:
                            key = kind, f
                            squares[key] = squares.get(key, 1e-2) + gradient**2
                            self.weights[key] = self.weights.get(key, 0.0) * (1 - penalty) + rate * gradient / squares[key] ** 0.5
        return self


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the field's further spans that touch none of them."""
    if not re.search("[0-9@]", text):
        return [], []
    base = pattern_spans(text)
    taken = sorted((s, e) for _, s, e in base)
    more = []
    for region in REGION.finditer(text):
        for kind, start, end in field.best(region[0]):
            start, end = start + region.start(), end + region.start()
            if not any(s < end and start < e for s, e in taken):
                more.append((kind, start, end))
    return base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def fit_span_field(docs: DataFrame, sample_regions: int = 1500) -> SpanField:
    """A field fitted on at most ``sample_regions`` short regions (under 200 characters), chosen by a hash of their text."""

    def regions(texts: list[bytes]) -> list:
        return [[[r for m in REGION.finditer(t.decode()) if len(r := m[0]) < 200] for t in texts]]

    found = add_columns(docs.select("text"), "text", {"regions": "array<string>"}, regions).select(F.explode("regions").alias("region"))
    rows = found.distinct().orderBy(F.xxhash64("region"), "region").limit(sample_regions).collect()
    return SpanField().fit([r.region for r in rows])


def find_personal_data(docs: DataFrame, redacted: bool = False, field: SpanField | None = None) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``pii_spans`` as ``kind:start:end`` texts (code points, end exclusive).

    Spans are ordered by kind (email, ip, card, phone), then start. With
    ``redacted``, ``text`` has the spans replaced, and null becomes empty. Null
    and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or fit_span_field(docs))

    def find(texts: list[bytes]) -> list:
        decoded = [t.decode() for t in texts]
        found = [all_spans(t, shared.value) for t in decoded]
        lists = [[[f"{k}:{s}:{e}" for k, s, e in spans] for spans in side] for side in zip(*found, strict=True)]
        return [*lists, [redact(t, spans) for t, (_, spans) in zip(decoded, found, strict=True)]] if redacted else lists

    kinds = {"pattern_spans": "array<string>", "pii_spans": "array<string>"} | ({"text": "string"} if redacted else {})
    return add_columns(docs, "text", kinds, find)
