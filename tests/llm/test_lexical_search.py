"""Ranked search against scoring every document for every query. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from ordergrid.llm import lexical_search

DOCS = "doc_id bigint, text string, terms int, rank string"
ITEMS = "item_id string, text string, score int"
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def brute_force(docs, items, k):
    counted = [(d[0], Counter(terms(d[1]))) for d in docs if d[0] is not None and terms(d[1])]
    total, held = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    found = []
    for item, text, _ in set(items):
        scored = []
        for doc, counts in counted:
            length = 25 + 75 * sum(counts.values()) * len(counted) // total
            parts = (math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length)) for t in terms(text) if counts[t])
            scored.append((-sum(parts), doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0])[:k], 1)]
    return sorted(found, key=str)


def search(spark, docs, items, k=10):
    found = lexical_search.rank_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), k)
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize(("postings", "block"), [(1_500_000, 200_000), (300, 15)])
def test_scores_and_order_equal_brute_force(spark, monkeypatch, postings, block):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)] + ["Straße", "ÉTÉ", "x2-y"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 40, 200]))), 0, "") for i in range(400)]
    items = [(f"q{i}", ", ".join(draw.choices(words, k=12)), i) for i in range(12)]
    assert search(spark, docs, items) == brute_force(docs, items, 10)


def test_lists_are_not_read_to_their_end():
    """The last documents are never met, since earlier ones already score higher than any of them could."""
    import numpy as np

    impacts = np.arange(10_000, 0, -1)
    lists = lexical_search.ImpactLists(np.arange(10_000), np.ones(10_000, np.int64), np.zeros(10_000, np.int64), impacts, 1)
    lists.owners[5000:] = -10**9
    assert lists.search({0: 1}, np.zeros((0, 2), np.int64), 3).tolist() == [[-10_000, 0], [-9999, 1], [-9998, 2]]


def test_nulls_ties_and_repeats(spark):
    docs = [(3, "red fox", 0, ""), (2, "Fox RED", 0, ""), (2, "Fox RED", 0, ""), (4, None, 0, ""), (5, " .. ", 0, ""), (None, "red", 0, ""), (6, "blue", 0, "")]
    items = [("a", "red red", 1), ("a", "red red", 1), ("a", "blue", 1), (None, "fox", 1), ("b", None, 1), ("c", "green", 1)]
    assert search(spark, docs, items) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    assert search(spark, [], [("a", "red", 1)]) == search(spark, [(1, "red", 0, "")], []) == []
