"""Orders likely to arrive late, flagged with models that know only what was known at the time."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrid.functions.labels import is_late
from ordergrid.operators.clean import clean_export
from ordergrid.operators.dedup import current_rows
from ordergrid.operators.history import month_end_versions, month_start
from ordergrid.operators.star import dim_order
from ordergrid.plans import ml
from ordergrid.schema import FACT_COLUMNS


def _features(clean: DataFrame) -> list[Column]:
    """Label and order-time features of cleaned lines, every attribute the line's own."""
    sources = {name: (source, dtype) for name, source, dtype in FACT_COLUMNS}
    numbers = [F.col(sources[n][0]).try_cast(sources[n][1]).alias(n) for n in ml.NUMERIC]
    return [is_late(F.col("delivery_status")).cast("int").alias("is_late"), *ml.CATEGORICAL, *numbers]


def monthly_weights(lines: DataFrame, months: list[datetime.date]) -> DataFrame:
    """Weights by name of one late-delivery model per month, each fitted to the line versions known when it began.

    ``lines`` are versions with ``seen_from`` and ``seen_until``. All models
    are fitted side by side over distinct feature rows. A month that knows no
    late or no on-time line has no model.
    """
    schema = "order_month date, weights map<string, double>"
    if not months:
        return lines.sparkSession.createDataFrame([], schema)
    names = {f"{month:%Y%m}": month for month in months}
    known = {name: (F.col("seen_from") <= F.lit(m)) & (F.col("seen_until").isNull() | (F.col("seen_until") > F.lit(m))) for name, m in names.items()}
    groups = ml.grouped_features(lines, known)
    kinds = groups.agg(*[F.coalesce((F.sum(f"late_{n}") > 0) & (F.sum(f"late_{n}") < F.sum(f"lines_{n}")), F.lit(False)).alias(n) for n in names]).first()
    fitted = [n for n in names if kinds[n]]
    rows = []
    if fitted:
        levels = ml.found_levels(groups)
        weights = ml.fit_weights(groups, fitted, levels)
        rows = [(names[n], dict(zip(ml.weight_names(levels), map(float, w), strict=True))) for n, w in zip(fitted, weights, strict=True)]
    return lines.sparkSession.createDataFrame(rows, schema)


def _probability() -> Column:
    """Probability of lateness by the named ``weights`` beside a line; levels without weight add nothing."""
    margin = F.col("weights")["intercept"]
    for c in ml.CATEGORICAL:
        margin = margin + F.coalesce(F.try_element_at("weights", F.concat(F.lit(f"{c}="), F.col(c))), F.lit(0.0))
    for c in ml.NUMERIC:
        margin = margin + F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * F.col("weights")[c]
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def late_order_alerts(export: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every dated order with its risk of lateness, whether that reaches ``threshold``, and whether it came late.

    The model of an order's month is fitted to the rows that had landed before
    the month began, each line in its newest version then. ``risk`` is the mean
    over the order's current lines, NULL if its month has no model.
    """
    clean = clean_export(export)
    rows = clean.select("order_item_id", "ingest_time", *_features(clean))
    versions = month_end_versions(rows, [c for c in rows.columns if c not in ("order_item_id", "ingest_time")])

    current = clean_export(current_rows(export))
    orders = dim_order(current).where("order_date IS NOT NULL").select("order_id", month_start(F.col("order_date")).alias("order_month"))
    months = [r.order_month for r in orders.select("order_month").distinct().orderBy("order_month").collect()]
    lines = current.select("order_id", *_features(current)).join(orders, "order_id")
    # one row per calendar month
    scored = lines.join(F.broadcast(monthly_weights(versions, months)), "order_month", "left")
    risks = scored.groupBy("order_id", "order_month").agg(F.avg(_probability()).alias("risk"), (F.max("is_late") == 1).alias("late"))
    return risks.select("order_id", "order_month", "risk", (F.col("risk") >= threshold).alias("flagged"), "late")
