"""Licence notices inside documents: MinHash bands of text windows retrieve templates, shared shingles confirm them."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordergrid.llm.license_notices import NOTICES

SHINGLE_WORDS = 5
#: A window has this many shingles and begins half as many after the one before.
WINDOW = 8
#: Bands of one hash. A window that shares one of eight shingles with a template's collides with probability 1 - (7/8)^64, over 99.9%.
BANDS = 64


def _shingles(text: str | Column) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    following = [F.slice(words, i, F.greatest(F.size(words), F.lit(1))).alias(f"w{i}") for i in range(1, SHINGLE_WORDS + 1)]
    runs = F.slice(F.arrays_zip(*following), 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))
    return F.transform(runs, lambda run: F.xxhash64(run))


def _window_keys(shingles: str, known: str | None = None) -> Column:
    """Band keys of all windows, or of those with a known shingle: others can't match."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(shingles) - 1, F.lit(0)), F.lit(WINDOW // 2))
    windows = F.transform(starts, lambda s: F.slice(shingles, s + 1, WINDOW))
    if known is not None:
        windows = F.filter(windows, lambda w: F.arrays_overlap(w, known))
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    keys = F.transform(windows, lambda w: F.transform(bands, lambda b: F.xxhash64(b, F.array_min(F.transform(w, lambda h: F.xxhash64(h, b))))))
    return F.array_distinct(F.flatten(keys))


def _among(values: set[int]) -> str:
    """The condition that ``h`` is one of many numbers, looked up by hash."""
    return f"h IN ({','.join(f'{v}L' if v > -(1 << 63) else 'bigint(-9223372036854775808)' for v in sorted(values))})"


def _constant(rows: list[Row]) -> Column:
    """Rows of text and number lists as one constant array, which needs no Python to read."""

    def value(x: str | list[int]) -> str:
        return f"'{x}'" if isinstance(x, str) else f"cast(split('{','.join(map(str, x))}', ',') as array<bigint>)"

    structs = (", ".join(f"'{name}', {value(x)}" for name, x in row.asDict().items()) for row in rows)
    return F.expr(f"array({', '.join(f'named_struct({s})' for s in structs)})")


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, list[str]]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``license`` and ``containment`` for every licence whose notice a document holds.

    The band keys of a document's windows retrieve notices, and only those are
    compared. ``containment`` is the share of a notice's five-word shingles found in the
    text; the best notice of a licence counts. The passages that hold a licence's
    name and version must be there in full. Texts without a notice, null and
    empty ones included, give no rows, and repeated rows give theirs again.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(notices, "license string, text string, passages array<string>").coalesce(1)
    templates = templates.select(
        "license", F.array_distinct(_shingles("text")).alias("shingles"), F.array_distinct(F.flatten(F.transform("passages", _shingles))).alias("needed")
    )
    templates = templates.where(F.size("shingles") > 0).withColumn("keys", _window_keys("shingles")).collect()
    # a text with a notice has all words of its passages: one of each, the longest, rules most texts out cheaply
    rare = sorted({max(re.findall(r"\w+", p[0].lower()), key=len) for _, _, p in notices})
    known = {h for t in templates for h in (*t.shingles, *t.needed)}
    found = docs.where(F.lower(F.col("text").cast("string")).rlike("|".join(rare))).select("doc_id", _shingles("text").alias("shingles"))
    found = found.withColumn("hits", F.array_distinct(F.expr(f"filter(shingles, h -> {_among(known)})"))).where(F.size("hits") > 0)
    # the outer form keeps Spark from computing all keys once more in a filter before it
    banded = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "hits", _window_keys("shingles", "hits").alias("keys"))
    banded = banded.select("row", "doc_id", "hits", F.explode_outer("keys").alias("key"))

    # both tables are as small as the list of notices
    stored = spark.range(1).select(F.posexplode(_constant(templates)).alias("template", "t")).select("template", "t.*")
    retrieved = banded.join(F.broadcast(stored.select("template", F.explode("keys").alias("key"))), "key").select("row", "doc_id", "hits", "template").distinct()
    matches = retrieved.join(F.broadcast(stored.drop("keys")), "template").where(F.size(F.array_except("needed", "hits")) == 0)
    shares = matches.select("row", "doc_id", "license", (F.size(F.array_intersect("shingles", "hits")) / F.size("shingles")).alias("containment"))
    best = shares.where(F.col("containment") >= containment).groupBy("row", "doc_id", "license").agg(F.max("containment").alias("containment"))
    return best.select("doc_id", "license", "containment")
