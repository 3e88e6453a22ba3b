"""Analyses behind the recommendations: profiles, capture window, uniformity,
delays, promise re-quoting, settlement and statuses by payment type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.functions.exact import ratio
from ordergrid.functions.labels import is_late, over_promise
from ordergrid.operators.dedup import current_rows
from ordergrid.operators.star import Star
from ordergrid.plans.reports import with_pipeline_bucket
from ordergrid.schema import PII_COLUMNS, TOTAL


def null_profile(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """NULL rows and share per column in one pass; ``dead`` when the share reaches the threshold.

    An empty string is a value, not NULL.
    """
    totals = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = totals.select(
        "__rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in df.columns])
        ).alias("p"),
    )
    return stacked.select(
        "p.column_name",
        "p.null_rows",
        ratio(F.col("p.null_rows"), F.col("__rows")).alias("null_share"),
    ).withColumn("dead", F.coalesce(F.col("null_share") >= threshold, F.lit(False)))


def grain_profile(export: DataFrame, key: str = "order_id", skip: Sequence[str] = PII_COLUMNS) -> DataFrame:
    """Per column, how many orders hold more than one distinct value (NULL a value) on their current lines.

    Values are compared by 64-bit hashes, which are taken before any row moves.
    Per order, each column's least and greatest hash decide whether it varies;
    zero varying orders means order level.
    """
    columns = [c for c in export.columns if c != key and c not in skip]
    # a hash skips NULL, so the value is followed by whether it is NULL
    hashes = [F.xxhash64(F.col(c), F.isnull(c)).alias(f"h{i}") for i, c in enumerate(columns)]
    current = current_rows(export.select(*dict.fromkeys([key, "order_item_id", "ingest_time"]), *hashes))
    per_order = current.groupBy(key).agg(*[f(f"h{i}").alias(f"{name}{i}") for i in range(len(columns)) for name, f in (("lo", F.min), ("hi", F.max))])
    totals = per_order.agg(*[F.count_if(F.col(f"lo{i}") != F.col(f"hi{i}")).alias(f"v{i}") for i in range(len(columns))])
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("orders_varying")) for i, c in enumerate(columns)])
        ).alias("p")
    )
    return stacked.select("p.column_name", "p.orders_varying").withColumn("order_level", F.col("orders_varying") == 0)


def capture_window(star: Star, drop: float = 0.5, lookback: int = 3) -> DataFrame:
    """Orders per order month, flagged when below ``drop`` times the trailing mean.

    The trailing mean covers the previous ``lookback`` calendar months, those
    present only (a missing month is skipped, not counted as zero). The usable
    window ends before the first low month. The windows see one row per month.
    """
    od = F.col("order_date")
    monthly = (
        star.dim_order.where(od.isNotNull())
        .groupBy(F.year(od).alias("year"), F.month(od).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("__m", F.col("year") * 12 + F.col("month"))
    )
    trailing = Window.orderBy("__m").rangeBetween(-lookback, -1)
    flagged = monthly.withColumn("trailing_mean", F.avg("orders").over(trailing).cast("double")).withColumn(
        "low", F.coalesce(F.col("orders") < F.lit(drop) * F.col("trailing_mean"), F.lit(False))
    )
    seen_low = F.max(F.col("low").cast("int")).over(Window.orderBy("__m").rowsBetween(Window.unboundedPreceding, 0))
    return flagged.withColumn("in_window", seen_low == 0).select(
        "year", "month", "orders", "trailing_mean", "low", "in_window"
    )


def within_window(lines: DataFrame, start, end, date_column: str = "order_date") -> DataFrame:
    """Restrict lines to an order-date range [start, end)."""
    return lines.where((F.col(date_column) >= F.lit(start)) & (F.col(date_column) < F.lit(end)))


def uniformity_spread(star: Star) -> DataFrame:
    """Late rate, margin and discount per market, segment, category and weekday, with spreads.

    Lines are summed per key before categories and dates get their names, so
    the fact isn't shuffled for these small dimensions, and a category id with
    several names counts under each of them without touching the other
    dimensions. Each dimension's spread is the max minus min of its member rows.
    """
    lines = star.fact.join(star.dim_order.select("order_id", "market"), "order_id", "left").join(
        star.dim_customer.select("customer_id", F.col("customer_segment").alias("segment")), "customer_id", "left"
    )
    keys = {"market": "market", "segment": "segment", "category": "category_id", "weekday": "order_date_key"}
    stacked = lines.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(k).cast("string").alias("key")) for d, k in keys.items()])
        ).alias("d"),
        "delivery_status",
        "sales",
        "order_item_profit",
        "order_item_discount_rate",
    ).where(F.col("d.key").isNotNull())
    sums = stacked.groupBy("d.dimension", "d.key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_late(F.col("delivery_status"))).alias("late"),
        F.sum("order_item_profit").alias("profit"),
        F.sum("sales").alias("sales"),
        F.sum("order_item_discount_rate").alias("rates"),
        F.count("order_item_discount_rate").alias("rated"),
    )
    named = [
        sums.where("dimension in ('market', 'segment')").withColumn("value", F.col("key")),
        sums.where("dimension = 'category'").join(
            star.dim_category.select(F.col("category_id").cast("string").alias("key"), F.col("category_name").alias("value")), "key"
        ),
        sums.where("dimension = 'weekday'").join(
            star.dim_date.select(F.col("date_key").cast("string").alias("key"), F.col("day_of_week").alias("value")), "key"
        ),
    ]
    members = named[0].unionByName(named[1]).unionByName(named[2]).where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        ratio(F.sum("late"), F.sum("lines")).alias("late_rate"),
        ratio(F.sum("profit").cast(TOTAL), F.sum("sales").cast(TOTAL)).alias("net_margin"),
        ratio(F.sum("rates"), F.sum("rated")).alias("avg_discount_rate"),
    )
    spreads = members.groupBy("dimension").agg(
        *[(F.max(c) - F.min(c)).alias(c) for c in ["late_rate", "net_margin", "avg_discount_rate"]]
    )
    return members.select(
        "dimension", F.lit("value").alias("kind"), "value", "late_rate", "net_margin", "avg_discount_rate"
    ).unionByName(
        spreads.select(
            "dimension",
            F.lit("spread").alias("kind"),
            F.lit(None).cast("string").alias("value"),
            "late_rate",
            "net_margin",
            "avg_discount_rate",
        )
    )


def delay_distribution(fact: DataFrame) -> DataFrame:
    """Lines and share per days over (positive) or under (negative) the promise."""
    delays = fact.select((F.col("days_shipping_real") - F.col("days_shipping_scheduled")).cast("int").alias("delay_days"))
    counts = delays.groupBy("delay_days").agg(F.count(F.lit(1)).alias("lines"))
    # One row per distinct delay reaches this window.
    return counts.withColumn("share", ratio(F.col("lines"), F.sum("lines").over(Window.partitionBy())))


def promise_reset(fact: DataFrame, promises: DataFrame) -> DataFrame:
    """Over-promise share per mode today and if each mode were re-quoted.

    ``promises`` holds (shipping_mode, requoted_days), one row per mode; modes
    absent there keep their scheduled days.
    """
    lines = fact.join(promises.select("shipping_mode", "requoted_days"), "shipping_mode", "left")
    new_days = F.coalesce(F.col("requoted_days").cast("int"), F.col("days_shipping_scheduled"))
    return lines.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        ratio(F.count_if(over_promise(F.col("days_shipping_real"), F.col("days_shipping_scheduled"))), F.count(F.lit(1))).alias(
            "over_promise_now"
        ),
        ratio(F.count_if(over_promise(F.col("days_shipping_real"), new_days)), F.count(F.lit(1))).alias(
            "over_promise_requoted"
        ),
    )


def _lines_with_status(star: Star) -> DataFrame:
    return star.fact.join(star.dim_order.select("order_id", "order_status", "market", "order_date"), "order_id")


def settlement_summary(star: Star, status_buckets: DataFrame) -> DataFrame:
    """Order value and distinct orders settled, stuck and lost, with each bucket's value share."""
    per_status = (
        _lines_with_status(star)
        .groupBy("order_status")
        .agg(F.sum("sales").alias("value"), F.count_distinct("order_id").alias("orders"))
    )
    # Orders carry one status, so distinct orders add up across the statuses of a bucket.
    buckets = (
        with_pipeline_bucket(per_status, status_buckets)
        .groupBy("pipeline_bucket")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("value").cast(TOTAL).alias("order_value"))
    )
    total = F.sum("order_value").over(Window.partitionBy())
    return buckets.withColumn("value_share", ratio(F.col("order_value"), total))


def settlement_trend(star: Star, status_buckets: DataFrame) -> DataFrame:
    """Order value settled, stuck and lost per order month, with each bucket's share of the month.

    Lines take their order's month and status from the order dimension; orders
    without a parsable date are left out.
    """
    lines = _lines_with_status(star).where(F.col("order_date").isNotNull())
    per_status = lines.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "order_status"
    ).agg(F.sum("sales").alias("value"), F.count_distinct("order_id").alias("orders"))
    buckets = (
        with_pipeline_bucket(per_status, status_buckets)
        .groupBy("year", "month", "pipeline_bucket")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("value").cast(TOTAL).alias("order_value"))
    )
    # One row per (month, bucket) reaches this window.
    month_total = F.sum("order_value").over(Window.partitionBy("year", "month"))
    return buckets.withColumn("value_share", ratio(F.col("order_value"), month_total))


def promise_reset_by_market(star: Star, promises: DataFrame) -> DataFrame:
    """Over-promise share per shipping mode and market, today and with re-quoted promises."""
    lines = star.fact.join(star.dim_order.select("order_id", "market"), "order_id", "left")
    lines = lines.join(promises.select("shipping_mode", "requoted_days"), "shipping_mode", "left")
    new_days = F.coalesce(F.col("requoted_days").cast("int"), F.col("days_shipping_scheduled"))
    n = F.count(F.lit(1))
    return lines.groupBy("shipping_mode", "market").agg(
        n.alias("lines"),
        ratio(F.count_if(over_promise(F.col("days_shipping_real"), F.col("days_shipping_scheduled"))), n).alias("over_promise_now"),
        ratio(F.count_if(over_promise(F.col("days_shipping_real"), new_days)), n).alias("over_promise_requoted"),
    )


def status_by_payment(star: Star) -> DataFrame:
    """For every order status, orders of each payment type carrying it, zero rows included."""
    # One joined frame feeds both counts, so its shuffles run once and are reused.
    lines = star.fact.select("order_id", "payment_type").join(
        star.dim_order.select("order_id", "order_status"), "order_id"
    )
    pairs = lines.groupBy("order_status", "payment_type").agg(F.count_distinct("order_id").alias("orders"))
    per_type = lines.groupBy("payment_type").agg(F.count_distinct("order_id").alias("type_orders"))
    # Pivot fills every (status, type) cell, so types a status never uses show 0.
    types = [r.payment_type for r in per_type.select("payment_type").distinct().collect()]
    wide = pairs.groupBy("order_status").pivot("payment_type", types).agg(F.first("orders"))
    slots = [f"t{i}" for i in range(len(types))]
    wide = wide.toDF("order_status", *slots)
    long = wide.select(
        "order_status",
        F.explode(
            F.array(*[F.struct(F.lit(t).cast("string").alias("payment_type"), F.coalesce(F.col(s), F.lit(0)).alias("orders")) for t, s in zip(types, slots)])
        ).alias("p"),
    ).select("order_status", "p.payment_type", "p.orders")
    return long.join(per_type, long.payment_type.eqNullSafe(per_type.payment_type)).select(
        "order_status",
        long.payment_type,
        F.col("orders").cast("bigint").alias("orders"),
        ratio(F.col("orders"), F.col("type_orders")).alias("status_rate"),
    )


def unsettled_value_by_market(star: Star, status_buckets: DataFrame) -> DataFrame:
    """Sales stuck in the pipeline per market and order year, with its share of all sales."""
    lines = with_pipeline_bucket(_lines_with_status(star), status_buckets)
    stuck = F.col("pipeline_bucket") == "Stuck in pipeline"
    t = lines.groupBy("market", F.year("order_date").alias("year")).agg(
        F.coalesce(F.sum(F.when(stuck, F.col("sales"))), F.lit(0)).cast(TOTAL).alias("unsettled_value"),
        F.sum("sales").cast(TOTAL).alias("total_value"),
    )
    return t.withColumn("unsettled_share", ratio(F.col("unsettled_value"), F.col("total_value")))


def status_transitions(export: DataFrame) -> DataFrame:
    """Order status changes seen across re-sent versions of an order.

    Rows are first reduced to one per (order, arrival time), where all lines
    of an order agree; consecutive versions of an order whose status differs
    (NULL being a status of its own) form a transition. Per (from, to):
    transitions, distinct orders and mean days between the two versions.
    """
    versions = export.groupBy("order_id", "ingest_time").agg(F.first("order_status", ignorenulls=False).alias("order_status"))
    # Each order holds a handful of versions, so this window sees few rows per order.
    w = Window.partitionBy("order_id").orderBy("ingest_time")
    paired = versions.select(
        "order_id",
        F.lag("order_status").over(w).alias("from_status"),
        F.col("order_status").alias("to_status"),
        F.lag("ingest_time").over(w).alias("from_time"),
        F.col("ingest_time").alias("to_time"),
    ).where(F.col("from_time").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    seconds = F.unix_micros(F.col("to_time").cast("timestamp")) - F.unix_micros(F.col("from_time").cast("timestamp"))
    return paired.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("order_id").alias("orders"),
        (F.avg(seconds) / F.lit(86_400_000_000)).cast("double").alias("avg_days_between"),
    )
