"""Text quality without hand-made labels: simple labellers vote, their accuracies are estimated, and a linear scorer learns from them."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrid.llm.columns import add_columns

#: Letters become A or a, digits 0, white space a blank; other characters stay.
SHAPES = bytes(
    65 if 65 <= b <= 90 else 97 if b >= 128 or 97 <= b <= 122 else 48 if 48 <= b <= 57 else 32 if b <= 32 else b
    for b in range(256)
)
#: Labeller name: share of words from which it votes bad, share up to which it votes good.
LABELLERS = {
    "symbols": (0.1, 0.02),
    "shouting": (0.1, 0.03),
    "exclaiming": (0.1, 0.02),
    "digits": (0.3, 0.1),
    "odd words": (0.1, 0.05),
    "repeating": (0.1, 0.03),
    "monotonous": (0.4, 0.2),
}
#: What the labellers are expected to vote (good, bad, nothing) on good and on bad texts, and the share of all texts that this belief weighs.
EXPECTED_VOTES, BELIEF = ((0.97, 0.01, 0.02), (0.6, 0.35, 0.05)), 0.1
BUCKETS = 1024


@lru_cache(maxsize=50_000)
def _shape(word: bytes) -> tuple[int, tuple[bool, ...]]:
    """Feature bucket of a word's shape, and which labellers it alarms."""
    short = re.sub(rb"(.)\1+", rb"\1\1", word)
    symbols = re.search(rb"[#$%&*|\\^~<>{}=_]", short) is not None
    shouted = re.search(rb"AA", short) is not None and b"a" not in short
    return zlib.crc32(short[:8]) % (BUCKETS - 2), (symbols, shouted, b"!!" in word, b"0" in word, shouted or not re.fullmatch(rb"[\"'(]*A?a*[-'a]*[.,;:!?)\"']?", short))


def profile(text: bytes) -> tuple[str, dict[int, float]]:
    """The labellers' votes (g, b or - each) and hashed features: square roots of the shares of word shapes."""
    words = text.split()
    n = len(words)
    if not n:
        return "-" * len(LABELLERS), {}
    alarms, features = np.zeros(5), Counter()
    for shape, count in Counter(text.translate(SHAPES).split()).items():
        bucket, alarmed = _shape(shape) if len(shape) < 32 else _shape.__wrapped__(shape)
        alarms += np.multiply(alarmed, count)
        features[bucket] += count
    repeated = features[BUCKETS - 2] = sum(map(eq, words, words[1:]))
    alarms = [*alarms, repeated, n - 1 - len(set(zip(words, words[1:], strict=False)))]
    votes = "".join("b" if a >= bad * n else "g" if a <= good * n else "-" for a, (bad, good) in zip(alarms, LABELLERS.values(), strict=True))
    return votes, {k: (v / n) ** 0.5 for k, v in features.items() if v} | {BUCKETS - 1: 1.0}


def label_posteriors(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that a text is good for each pattern of votes, by expectation-maximisation.

    Labellers are taken as independent given the true label. Every labeller's
    votes are drawn towards ``EXPECTED_VOTES``, which also tells the two labels apart.
    """
    votes = np.array([["gb-".index(v) for v in p] for p in patterns])
    counts = np.array(list(patterns.values()), float)
    good = np.where((votes == 1).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for weight, expected in zip((good * counts, (1 - good) * counts), EXPECTED_VOTES, strict=True):
            log = np.full(len(votes), np.log(weight.sum() + 1))
            for column in votes.T:
                share = np.bincount(column, weight, 3) + BELIEF * counts.sum() * np.array(expected)
                log += np.log(share / share.sum())[column]
            logs.append(log)
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return dict(zip(patterns, good.tolist(), strict=True))


def fit_scorer(rows: np.ndarray, targets: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model for soft targets, by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, rows.T @ (targets - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def score_quality(docs: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """``docs`` with ``quality`` from 0 to 1, and ``label_votes``.

    Votes are counted over all documents. The linear scorer is fitted on at
    most ``sample_rows`` of them, chosen by a hash. Null and blank texts get
    quality 0. An empty table gives an empty result.
    """
    votes = add_columns(docs.select("text"), "text", {"label_votes": "string"}, lambda texts: [[profile(t)[0] for t in texts]])
    patterns = {r.label_votes: r["count"] for r in votes.groupBy("label_votes").count().collect()}
    posteriors = label_posteriors(patterns) if patterns else {}
    share = min(1.0, sample_rows / max(1, sum(patterns.values())))
    chosen = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def features(texts: list[bytes]) -> list:
        found = [profile(t) for t in texts]
        return [[v for v, _ in found], [list(f) for _, f in found], [[int(x * 1e6) for x in f.values()] for _, f in found]]

    kinds = {"label_votes": "string", "buckets": "array<int>", "amounts": "array<int>"}
    sample = add_columns(chosen, "text", kinds, features).select(*kinds).where(F.size("buckets") > 0).limit(sample_rows).collect()
    rows = np.zeros((len(sample), BUCKETS))
    for i, r in enumerate(sample):
        rows[i, r.buckets] = np.array(r.amounts) / 1e6
    weights = fit_scorer(rows, np.array([posteriors.get(r.label_votes, 0.5) for r in sample]))

    def score(texts: list[bytes]) -> list:
        found = [profile(t) for t in texts]
        totals = [sum(weights[k] * x for k, x in f.items()) if f else -np.inf for _, f in found]
        return [[float(1 / (1 + np.exp(-np.clip(x, -500, 500)))) if x > -np.inf else 0.0 for x in totals], [v for v, _ in found]]

    return add_columns(docs, "text", {"quality": "double", "label_votes": "string"}, score)
