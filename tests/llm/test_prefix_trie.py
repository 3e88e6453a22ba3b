"""The conversation trie against one that is built in memory. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ordergrid.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id bigint, turn int, role string, text string, depth int, key_a string"


def brute_force(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    children = defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in m if len(paths[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("band", [1, 3, 32])
def test_totals_equal_those_of_a_trie_in_memory(spark, band):
    draw = random.Random(band)
    rows = [(c * 7, t, draw.choice("ua"), draw.choice(["yes", "no way", "", "a b  c"]), 5, "x") for c in range(60) for t in range(draw.choice([1, 2, 4, 11]))]
    found = prefix_trie(spark.createDataFrame(rows, COLUMNS), band=band).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(rows)


def test_nulls_ties_repeats_and_conversations_without_turns(spark):
    rows = [(1, None, "u", "first", 0, ""), (1, 0, None, None, 0, ""), (1, 0, "a", "same number", 0, ""), (2, 3, "u", "first", 0, ""), (2, 3, "u", "first", 0, ""), (None, 1, "u", "lost", 0, "")]
    ids = spark.createDataFrame([(1,), (9,), (-4,), (None,)], "conv_id bigint").union(spark.createDataFrame([(2,)], "conv_id bigint"))
    found = prefix_trie(spark.createDataFrame(rows, COLUMNS), ids).collect()
    assert {tuple(r) for r in found} == brute_force(rows, [9, -4])


def test_many_conversations_end_at_one_node(spark):
    rows = [(c, 0, "u", "hello there", 0, "") for c in range(0, 6000, 3)]
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()} == brute_force(rows)


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).collect() == []
