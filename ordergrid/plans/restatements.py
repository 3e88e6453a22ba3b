"""Reports as they stood at past month ends: how they moved later, and how long order value stays open.

Both read the export once, however many past states they report. A version of
a line adds its values at the first snapshot that knows it and takes them away
at the one that knows a newer version; snapshots are running totals of these
changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.functions.dates import parse_export_timestamp
from ordergrid.functions.exact import to_decimal
from ordergrid.functions.labels import is_late
from ordergrid.operators.history import month_end_versions, month_start, running_totals

#: Greatest age in days of each band but the last.
AGE_BANDS = [("0-30", 30), ("31-60", 60), ("61-90", 90)]
OLDEST_BAND = "over 90"


def _amounts() -> list[Column]:
    """Sales of a line and whether it has any, so that a sum over NULLs alone can be NULL."""
    cents = to_decimal(F.col("sales"), 22, 2)
    return [F.coalesce(cents, F.lit(0).cast("decimal(22,2)")).alias("sales"), cents.isNotNull().cast("bigint").alias("priced")]


def _sales() -> Column:
    return F.when(F.col("priced") > 0, F.col("sales").cast("decimal(22,2)"))


def _last_snapshot(export: DataFrame) -> Column:
    """The latest instant that the export can speak for, as a literal."""
    return F.lit(export.agg(F.max("ingest_time")).first()[0]).cast("timestamp_ntz")


def monthly_report_restatement(export: DataFrame, oldest: int = 12) -> DataFrame:
    """Lines, sales and late rate of every order month as reported 0 to ``oldest`` months after it ended."""
    versions = month_end_versions(export, ["order_date", "sales", "delivery_status"])
    month = month_start(parse_export_timestamp(F.col("order_date"))).alias("order_month")
    lines = versions.select(month, "seen_from", "seen_until", *_amounts(), is_late(F.col("delivery_status")).cast("bigint").alias("late"))

    def age(snapshot: str) -> Column:
        return F.months_between(snapshot, month_start(F.col("order_month"), 1)).cast("int")

    first, end = F.greatest(age("seen_from"), F.lit(0)), F.coalesce(age("seen_until"), F.lit(oldest + 1))
    lines = lines.where("order_month IS NOT NULL").withColumns({"first": first, "end": end}).where((F.col("first") < F.col("end")) & (F.col("first") <= oldest))
    signs = F.array(F.struct(F.col("first").alias("age_months"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("age_months"), F.lit(-1).alias("sign")))
    changes = lines.select("order_month", F.inline(signs), "sales", "priced", "late").where(F.col("age_months") <= oldest)
    changes = changes.select("order_month", "age_months", F.col("sign").alias("lines"), *[(F.col(c) * F.col("sign")).alias(c) for c in ("sales", "priced", "late")])
    totals = running_totals(changes, ["order_month"], "age_months", ["lines", "sales", "priced", "late"])
    # a total stands until the next change
    until = F.coalesce(F.lead("age_months").over(Window.partitionBy("order_month").orderBy("age_months")) - 1, F.lit(oldest))
    reports = totals.withColumn("until", until).withColumn("age_months", F.explode(F.sequence("age_months", "until"))).where("lines > 0")
    reports = reports.where(F.add_months("order_month", F.col("age_months") + 1).cast("timestamp_ntz") <= _last_snapshot(export))
    return reports.select("order_month", "age_months", "lines", _sales().alias("sales"), (F.col("late") / F.col("lines")).alias("late_rate"))


def open_value_aging(export: DataFrame, buckets: DataFrame) -> DataFrame:
    """Orders and sales value stuck in the pipeline at every month's end, per status and age of the order.

    A line moves on to the next band at the first snapshot at which its order
    is old enough. ``orders`` counts an order once, however many of its lines
    share a status and band.
    """
    stuck = buckets.where("pipeline_bucket = 'Stuck in pipeline'").select("order_status")
    versions = month_end_versions(export, ["order_id", "order_date", "order_status", "sales"])
    lines = versions.join(stuck, "order_status").select(
        "order_id", "order_status", "seen_from", "seen_until", parse_export_timestamp(F.col("order_date")).cast("date").alias("ordered"), *_amounts()
    )

    def first_older_than(days: int) -> Column:
        return month_start(F.date_add("ordered", days), 1)

    limits = [F.lit(None).cast("date"), *(first_older_than(days) for _, days in AGE_BANDS), F.lit(None).cast("date")]
    names = [*(name for name, _ in AGE_BANDS), OLDEST_BAND]
    spans = [(F.lit(name), low, high) for name, low, high in zip(names, limits, limits[1:], strict=False)]
    undated = [(F.lit(None).cast("string"), limits[0], limits[0])]

    def pieces(parts: list[tuple[Column, Column, Column]]) -> Column:
        # greatest and least pass over NULL, which stands for no limit
        return F.array(*[F.struct(n.alias("age_band"), F.greatest("seen_from", low).alias("first"), F.least("seen_until", high).alias("end")) for n, low, high in parts])

    aged = lines.select("order_id", "order_status", F.inline(F.when(F.col("ordered").isNull(), pieces(undated)).otherwise(pieces(spans))), "sales", "priced")
    aged = aged.where("end IS NULL OR first < end")
    signs = F.array(F.struct(F.col("first").alias("snapshot_date"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("snapshot_date"), F.lit(-1).alias("sign")))
    changes = aged.select("order_id", "order_status", "age_band", F.inline(signs), "sales", "priced").where("snapshot_date IS NOT NULL")
    group, order = ["order_status", "age_band"], ["order_id", "order_status", "age_band"]
    amounts = [(F.col(c) * F.col("sign")).alias(c) for c in ("sales", "priced")]
    steps = changes.select(*order, "snapshot_date", F.col("sign").alias("lines"), *amounts).groupBy(*order, "snapshot_date").agg(*[F.sum(c).alias(c) for c in ("lines", "sales", "priced")])
    # an order enters a band with its first line there and leaves with its last
    so_far = F.sum("lines").over(Window.partitionBy(*order).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0))
    steps = steps.withColumn("after", so_far).withColumn("orders", (F.col("after") > 0).cast("bigint") - (F.col("after") - F.col("lines") > 0).cast("bigint"))
    totals = running_totals(steps, group, "snapshot_date", ["orders", "sales", "priced"])
    following = F.add_months(F.lead("snapshot_date").over(Window.partitionBy(*group).orderBy("snapshot_date")), -1)
    until = F.least(following, month_start(_last_snapshot(export), 1))
    snapshots = totals.withColumn("until", until).where("orders > 0 AND snapshot_date <= until")
    snapshots = snapshots.withColumn("snapshot_date", F.explode(F.sequence("snapshot_date", "until", F.expr("INTERVAL 1 MONTH"))))
    return snapshots.select("snapshot_date", *group, "orders", _sales().alias("open_value"))
