"""Cleaning the export: dropping columns, probing copies, parsing dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrid.functions.dates import date_key, parse_timestamp
from ordergrid.functions.labels import at_loss, discount_band, is_late, over_promise
from ordergrid.schema import (
    DEAD_COLUMNS,
    DUPLICATE_COLUMNS,
    DUPLICATE_PROBE_PAIRS,
    DUPLICATE_THRESHOLD,
    PII_COLUMNS,
)


def drop_columns(df: DataFrame, *groups: Sequence[str]) -> DataFrame:
    """Drop every named column that exists; absent names are ignored."""
    names = [c for group in groups for c in group]
    return df.drop(*[c for c in names if c in df.columns])


def duplicate_column_probe(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]] = DUPLICATE_PROBE_PAIRS,
    threshold: float = DUPLICATE_THRESHOLD,
) -> DataFrame:
    """How often each candidate copy agrees with its original, in one pass.

    A row agrees when both values are non-NULL and equal after rounding each
    to 2 decimals, half to even. ``agree_share`` divides by all rows, repeats
    included; ``dropped`` is ``agree_share > threshold``.
    """
    present = [(a, b) for a, b in pairs if a in df.columns and b in df.columns]
    sums = [
        F.count_if(F.bround(F.col(a).cast("double"), 2) == F.bround(F.col(b).cast("double"), 2)).alias(f"agree_{i}")
        for i, (a, b) in enumerate(present)
    ]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *sums)
    rows = [
        F.struct(
            F.lit(a).alias("left_column"),
            F.lit(b).alias("right_column"),
            F.try_divide(F.col(f"agree_{i}").cast("double"), F.col("rows").cast("double")).alias("agree_share"),
        )
        for i, (a, b) in enumerate(present)
    ]
    return (
        totals.select(F.explode(F.array(*rows)).alias("p"))
        .select("p.*")
        .withColumn("dropped", F.coalesce(F.col("agree_share") > threshold, F.lit(False)))
    )


def copies_to_drop(df: DataFrame, candidates: Sequence[str] = ("sales_per_customer",)) -> list[str]:
    """Names of probed copies that agree often enough to be dropped (one small action)."""
    pairs = [(a, b) for a, b in DUPLICATE_PROBE_PAIRS if a in candidates]
    if not pairs:
        return []
    found = duplicate_column_probe(df, pairs).where("dropped").select("left_column").collect()
    return [r.left_column for r in found]


def with_parsed_dates(df: DataFrame, columns: Sequence[str] = ("order_date", "shipping_date"), fmt: str | None = None) -> DataFrame:
    """Parse date text columns in place and add a yyyymmdd ``<column>_key`` for each."""
    out = df
    for c in columns:
        out = out.withColumn(c, parse_timestamp(F.col(c), fmt)).withColumn(f"{c}_key", date_key(F.col(c)))
    return out


def fill_unknown(df: DataFrame, sentinels: dict) -> DataFrame:
    """Replace NULL in each named column by its sentinel, e.g. a missing zipcode by -1."""
    return df.select(*[F.coalesce(F.col(c), F.lit(sentinels[c])).alias(c) if c in sentinels else F.col(c) for c in df.columns])


def with_discount_band(df: DataFrame, rate: str = "order_item_discount_rate") -> DataFrame:
    return df.withColumn("discount_band", discount_band(F.col(rate)))


def with_line_flags(df: DataFrame) -> DataFrame:
    """0/1 flags per fact line: late (status 'Late delivery'), over promise, at a loss; NULL gives 0."""
    return (
        df.withColumn("late", is_late(F.col("delivery_status")).cast("int"))
        .withColumn("over_promise", over_promise(F.col("days_shipping_real"), F.col("days_shipping_scheduled")).cast("int"))
        .withColumn("at_loss", at_loss(F.col("order_item_profit")).cast("int"))
    )


def clean_export(export: DataFrame, extra_drops: Sequence[str] = ()) -> DataFrame:
    """The personal-data-free line table every star table is cut from.

    Drops personal, dead and copied columns (plus ``extra_drops``, such as a
    probed copy), parses both date texts with their keys and fills a missing
    customer zipcode with -1.
    """
    out = drop_columns(export, PII_COLUMNS, DEAD_COLUMNS, DUPLICATE_COLUMNS, extra_drops)
    out = with_parsed_dates(out)
    out = out.withColumn("customer_zipcode", F.col("customer_zipcode").try_cast("int"))
    return fill_unknown(out, {"customer_zipcode": -1})
