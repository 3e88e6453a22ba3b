"""What the export showed at each month's end: versions of order lines with the time in which they were the newest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.operators.dedup import one_per_key


def month_start(day: Column, months: int = 0) -> Column:
    """First day of the month that lies ``months`` after that of ``day``."""
    return F.add_months(F.trunc(day, "month"), months)


def month_end_versions(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every version of a line that some month's end saw, with ``columns``, ``seen_from`` and ``seen_until``.

    Both are snapshot dates, the first day after a month: ``seen_from`` is the
    first snapshot that knows the version, ``seen_until`` the first one that
    knows a newer one instead (NULL for the current version). A snapshot knows
    the rows that landed before its first instant. Versions that were replaced
    within their month are dropped before anything moves, so a line re-sent
    very often shrinks to one row per month; copies of a row change nothing.
    """
    rows = export.select("order_item_id", "ingest_time", *columns).withColumn("seen_from", month_start(F.col("ingest_time"), 1))
    last = one_per_key(rows, ["order_item_id", "seen_from"], [F.col("ingest_time").desc()])
    following = F.lead("seen_from").over(Window.partitionBy("order_item_id").orderBy("seen_from"))
    return last.withColumn("seen_until", following).drop("ingest_time")


def running_totals(changes: DataFrame, keys: Sequence[str], at: str, sums: Sequence[str]) -> DataFrame:
    """Signed changes summed per key and point ``at``, then added up along ``at``."""
    steps = changes.groupBy(*keys, at).agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(*keys, at, *[F.sum(c).over(so_far).alias(c) for c in sums])
