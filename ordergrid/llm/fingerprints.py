"""SimHash fingerprints of whole texts with built-in functions, and search within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two counters of 32 bits in one number: bit i of a hash and bit i + 32.
TWO_BITS = 1 | 1 << 32


def text_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and bigint ``fingerprint``, one row for each key and different text.

    Terms are pairs of neighbouring words in lower case (a single word stands
    alone), weighted by how often they occur. Each term's hash votes with its
    weight on all 64 bits. Equal texts get equal fingerprints, null and blank
    texts zero; a repeated row only repeats its votes.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    rows = texts.select(*keys, F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("__text"), words.alias("__words"))
    following = F.when(F.size("__words") > 1, F.slice("__words", 2, F.greatest(F.size("__words") - 1, F.lit(1)))).otherwise(F.array(F.lit("")))
    pairs = rows.select(*keys, "__text", F.inline_outer(F.arrays_zip(F.col("__words").alias("a"), following.alias("b"))))
    hashed = pairs.where("b is not null or a is null").select(*keys, "__text", F.when(F.col("a").isNotNull(), F.xxhash64("a", "b")).alias("h"))
    votes = hashed.groupBy(*keys, "__text").agg(
        F.count("h").alias("__n"), *[F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(TWO_BITS))).alias(f"__v{i}") for i in range(32)]
    )
    bits = F.lit(0).cast("bigint")
    for i in range(32):
        for count, bit in ((F.col(f"__v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), i), (F.shiftrightunsigned(f"__v{i}", 32), i + 32)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits.bitwiseOR(F.when(2 * count > F.col("__n"), F.lit(value).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return votes.select(*keys, "__text", bits.alias("fingerprint")).drop("__text")


def differing_bits(a: str | Column, b: str | Column) -> Column:
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated cosine of two texts' term weights, from 0 to 1: the cosine of the angle that differing bits span."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(3.141592653589793 / 64)))


def as_hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``(query, found)`` of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` blocks. Two fingerprints in reach
    agree in at least two blocks, so each pair of blocks is the key of one table.
    """
    n = radius + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [sum(1 << b for k in pair for b in range(edges[k], edges[k + 1])) for pair in combinations(range(n), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        values = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keyed = values.select(name, F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in signed])).alias("table", "mask"))
        return keyed.select(name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("key"))

    pairs = tables(queries, "query").join(tables(index, "found"), ["table", "key"])
    return pairs.where(differing_bits("query", "found") <= radius).select("query", "found").distinct()


def close_texts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Each different ``fingerprint`` with ``n_close``, how many other rows have one within ``radius`` bits.

    Rows with equal fingerprints are counted first and searched for once. Null has no row.
    """
    values = prints.where("fingerprint is not null").groupBy("fingerprint").count()
    pairs = within_radius(values, values, radius).join(values.select(F.col("fingerprint").alias("found"), "count"), "found")
    return pairs.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("count") - 1).alias("n_close"))
