"""The analysis questions and reporting views over the star.

Percentages are on a 0-100 scale and computed exactly before rounding half up
(see ``ordergrid.functions.exact``); sums skip NULLs. Joins are inner, so a
line whose dimension row is missing drops out of a joined report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.functions.exact import half_up, round_ratio, round_ratio_of_rates
from ordergrid.functions.labels import at_loss, discount_band, is_fraud, is_late, over_promise
from ordergrid.operators.star import Star



def _late():
    return is_late(F.col("delivery_status"))


def _loss():
    return at_loss(F.col("order_item_profit"))


def _lines():
    return F.count(F.lit(1))


def _late_sales():
    return F.sum(F.when(_late(), F.col("sales")).otherwise(F.lit(0)))


def delivery_reliability(fact: DataFrame) -> DataFrame:
    """Three late signals side by side: the risk flag, the status and real over promised days."""
    totals = fact.agg(
        F.sum("late_delivery_risk").alias("flag_sum"),
        F.count("late_delivery_risk").alias("flag_n"),
        F.count_if(_late()).alias("late"),
        F.count_if(over_promise(F.col("days_shipping_real"), F.col("days_shipping_scheduled"))).alias("over"),
        _lines().alias("lines"),
    )
    return totals.select(
        round_ratio(F.col("flag_sum"), F.col("flag_n"), 1, 100).alias("risk_flag_pct"),
        round_ratio(F.col("late"), F.col("lines"), 1, 100).alias("status_late_pct"),
        round_ratio(F.col("over"), F.col("lines"), 1, 100).alias("actual_over_promise_pct"),
    )


def _mode_totals(fact: DataFrame) -> DataFrame:
    both = F.col("days_shipping_real").isNotNull() & F.col("days_shipping_scheduled").isNotNull()
    return fact.groupBy("shipping_mode").agg(
        _lines().alias("lines"),
        F.sum("days_shipping_scheduled").alias("sched_sum"),
        F.count("days_shipping_scheduled").alias("sched_n"),
        F.sum("days_shipping_real").alias("real_sum"),
        F.count("days_shipping_real").alias("real_n"),
        F.sum(F.when(both, F.col("days_shipping_real") - F.col("days_shipping_scheduled"))).alias("gap_sum"),
        F.count_if(both).alias("gap_n"),
        F.count_if(_late()).alias("late"),
    )


def lateness_by_mode(fact: DataFrame) -> DataFrame:
    """Promised against actual days and late share per shipping mode, worst first."""
    t = _mode_totals(fact)
    return t.select(
        "shipping_mode",
        "lines",
        round_ratio(F.col("sched_sum"), F.col("sched_n"), 1).alias("promised_days"),
        round_ratio(F.col("real_sum"), F.col("real_n"), 1).alias("actual_days"),
        round_ratio(F.col("late"), F.col("lines"), 1, 100).alias("late_pct"),
    ).orderBy(F.col("late_pct").desc_nulls_first(), F.col("shipping_mode").asc_nulls_first())


def delivery_by_shipping_mode(fact: DataFrame) -> DataFrame:
    """Reporting view: lines, mean promised, actual and gap days, late rate per mode."""
    t = _mode_totals(fact)
    return t.select(
        "shipping_mode",
        F.col("lines").alias("order_lines"),
        round_ratio(F.col("sched_sum"), F.col("sched_n"), 2).alias("avg_promised_days"),
        round_ratio(F.col("real_sum"), F.col("real_n"), 2).alias("avg_actual_days"),
        round_ratio(F.col("gap_sum"), F.col("gap_n"), 2).alias("avg_delivery_gap_days"),
        round_ratio(F.col("late"), F.col("lines"), 1, 100).alias("late_rate_pct"),
    )


def _lines_by_order_month(star: Star) -> DataFrame:
    """Fact lines dated by their order's date key in the date dimension (inner joins)."""
    orders = star.dim_order.select("order_id", F.col("order_date_key").alias("date_key"))
    days = star.dim_date.select("date_key", "year", "month")
    return star.fact.join(orders, "order_id").join(days, "date_key")


def monthly_late_change(star: Star) -> DataFrame:
    """Late rate per order month and its change from the previous month with data."""
    monthly = _lines_by_order_month(star).groupBy("year", "month").agg(
        F.count_if(_late()).alias("late"), _lines().alias("lines")
    )
    # One row per month reaches this window, so a single ordered partition is cheap.
    w = Window.orderBy("year", "month")
    prev_late, prev_lines = F.lag("late").over(w), F.lag("lines").over(w)
    return (
        monthly.select(
            "year",
            "month",
            round_ratio(F.col("late"), F.col("lines"), 1, 100).alias("late_pct"),
            round_ratio(prev_late, prev_lines, 1, 100).alias("prev_month_late_pct"),
            round_ratio_of_rates(F.col("late"), F.col("lines"), prev_late, prev_lines, 1, 100).alias("change_pts"),
        )
        .orderBy("year", "month")
    )


def monthly_delivery_trend(star: Star) -> DataFrame:
    """Reporting view: lines, late rate and sales per order month."""
    return _lines_by_order_month(star).groupBy("year", "month").agg(
        _lines().alias("order_lines"),
        round_ratio(F.count_if(_late()), _lines(), 1, 100).alias("late_rate_pct"),
        half_up(F.sum("sales"), 0).alias("sales"),
    )


def revenue_exposure_by_segment(star: Star) -> DataFrame:
    """Sales, sales on late lines and late share per customer segment."""
    segments = star.dim_customer.select("customer_id", "customer_segment")
    return (
        star.fact.join(segments, "customer_id")
        .groupBy("customer_segment")
        .agg(
            half_up(F.sum("sales"), 0).alias("total_sales"),
            half_up(_late_sales(), 0).alias("sales_on_late_orders"),
            round_ratio(F.count_if(_late()), _lines(), 1, 100).alias("late_pct"),
        )
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col("customer_segment").asc_nulls_first())
    )


def profitability(fact: DataFrame) -> DataFrame:
    """Headline sales, profit, net margin and share of lines sold at a loss."""
    t = fact.agg(
        F.sum("sales").alias("sales"),
        F.sum("order_item_profit").alias("profit"),
        F.count_if(_loss()).alias("loss"),
        _lines().alias("lines"),
    )
    return t.select(
        half_up(F.col("sales"), 0).alias("total_sales"),
        half_up(F.col("profit"), 0).alias("total_profit"),
        round_ratio(F.col("profit"), F.col("sales"), 1, 100).alias("net_margin_pct"),
        round_ratio(F.col("loss"), F.col("lines"), 1, 100).alias("pct_lines_at_loss"),
    )


def loss_concentration(fact: DataFrame) -> DataFrame:
    """How many of the products sold lose money overall."""
    per_product = fact.groupBy("product_card_id").agg(F.sum("order_item_profit").alias("profit"))
    return per_product.agg(
        F.count_if(F.col("profit") < 0).alias("loss_making_products"),
        F.count("product_card_id").alias("total_products"),
    )


def _band_totals(fact: DataFrame) -> DataFrame:
    return (
        fact.withColumn("discount_band", discount_band(F.col("order_item_discount_rate")))
        .groupBy("discount_band")
        .agg(
            _lines().alias("lines"),
            F.sum("order_item_profit").alias("profit_sum"),
            F.count("order_item_profit").alias("profit_n"),
            F.count_if(_loss()).alias("loss"),
        )
    )


def discount_erosion(fact: DataFrame) -> DataFrame:
    """Profit per line and loss share per discount band, by band label."""
    return (
        _band_totals(fact)
        .select(
            "discount_band",
            "lines",
            round_ratio(F.col("profit_sum"), F.col("profit_n"), 2).alias("avg_profit_per_line"),
            round_ratio(F.col("loss"), F.col("lines"), 1, 100).alias("pct_lines_at_loss"),
        )
        .orderBy("discount_band")
    )


def discount_impact(fact: DataFrame) -> DataFrame:
    """Reporting view of ``discount_erosion`` with ``order_lines`` and no row order."""
    return _band_totals(fact).select(
        "discount_band",
        F.col("lines").alias("order_lines"),
        round_ratio(F.col("profit_sum"), F.col("profit_n"), 2).alias("avg_profit_per_line"),
        round_ratio(F.col("loss"), F.col("lines"), 1, 100).alias("pct_lines_at_loss"),
    )


def category_performance(star: Star) -> DataFrame:
    """Reporting view per category name: sales, profit, margin, order value, late rate."""
    lines = star.fact.join(star.dim_category, "category_id")
    t = lines.groupBy("category_name").agg(
        F.sum("sales").alias("sales"),
        F.sum("order_item_profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(_late()).alias("late"),
        _lines().alias("lines"),
    )
    return t.select(
        "category_name",
        half_up(F.col("sales"), 0).alias("sales"),
        half_up(F.col("profit"), 0).alias("profit"),
        round_ratio(F.col("profit"), F.col("sales"), 1, 100).alias("net_margin_pct"),
        round_ratio(F.col("sales"), F.col("orders"), 0).alias("avg_order_value"),
        round_ratio(F.col("late"), F.col("lines"), 1, 100).alias("late_rate_pct"),
    )


def with_pipeline_bucket(df: DataFrame, status_buckets: DataFrame) -> DataFrame:
    """Attach each order status's settlement bucket; unknown and NULL statuses are 'Lost'.

    ``status_buckets`` is the small parameter table (order_status, pipeline_bucket),
    one row per status, so the join never multiplies rows.
    """
    buckets = status_buckets.select("order_status", "pipeline_bucket")
    return df.join(buckets, "order_status", "left").withColumn(
        "pipeline_bucket", F.coalesce(F.col("pipeline_bucket"), F.lit("Lost"))
    )


def stuck_statuses(status_buckets: DataFrame) -> DataFrame:
    """Order statuses whose value is stuck in the pipeline, marked by a true ``stuck``."""
    return status_buckets.where("pipeline_bucket = 'Stuck in pipeline'").select("order_status", F.lit(True).alias("stuck"))


def order_status_value(star: Star, status_buckets: DataFrame) -> DataFrame:
    """Reporting view: orders and sales value per order status, with its bucket."""
    per_status = (
        star.fact.select("order_id", "sales")
        .join(star.dim_order.select("order_id", "order_status"), "order_id")
        .groupBy("order_status")
        .agg(F.count_distinct("order_id").alias("orders"), half_up(F.sum("sales"), 0).alias("order_value"))
    )
    return with_pipeline_bucket(per_status, status_buckets).select(
        "order_status", "pipeline_bucket", "orders", "order_value"
    )


def payment_fraud(star: Star) -> DataFrame:
    """Suspected-fraud orders and fraud rate per payment type, per distinct order."""
    per_order = (
        star.fact.select("order_id", "payment_type")
        .join(star.dim_order.select("order_id", "order_status"), "order_id")
        .groupBy("payment_type", "order_id")
        .agg(F.max(is_fraud(F.col("order_status"))).alias("fraud"))
    )
    t = per_order.groupBy("payment_type").agg(_lines().alias("orders"), F.count_if("fraud").alias("fraud_orders"))
    return t.select(
        "payment_type",
        "orders",
        "fraud_orders",
        round_ratio(F.col("fraud_orders"), F.col("orders"), 2, 100).alias("fraud_rate_pct"),
    )


def discount_erosion_by_category(star: Star) -> DataFrame:
    """Profit per line and loss share per category name and discount band.

    Shows whether discounting erodes profit alike in every category. Lines
    join the category dimension (a two-name id counts under both names).
    """
    lines = star.fact.join(star.dim_category, "category_id").withColumn(
        "discount_band", discount_band(F.col("order_item_discount_rate"))
    )
    t = lines.groupBy("category_name", "discount_band").agg(
        _lines().alias("lines"),
        F.sum("order_item_profit").alias("profit_sum"),
        F.count("order_item_profit").alias("profit_n"),
        F.count_if(_loss()).alias("loss"),
    )
    return t.select(
        "category_name",
        "discount_band",
        "lines",
        round_ratio(F.col("profit_sum"), F.col("profit_n"), 2).alias("avg_profit_per_line"),
        round_ratio(F.col("loss"), F.col("lines"), 1, 100).alias("pct_lines_at_loss"),
    )


def delivery_gap_by_market(star: Star) -> DataFrame:
    """Promised and actual days, mean gap and late rate per market and shipping mode.

    Checks whether the shipping-mode root cause holds in every market; lines
    take the market of their order.
    """
    both = F.col("days_shipping_real").isNotNull() & F.col("days_shipping_scheduled").isNotNull()
    lines = star.fact.join(star.dim_order.select("order_id", "market"), "order_id")
    t = lines.groupBy("market", "shipping_mode").agg(
        _lines().alias("lines"),
        F.sum(F.when(both, F.col("days_shipping_real") - F.col("days_shipping_scheduled"))).alias("gap_sum"),
        F.count_if(both).alias("gap_n"),
        F.count_if(_late()).alias("late"),
    )
    return t.select(
        "market",
        "shipping_mode",
        "lines",
        round_ratio(F.col("gap_sum"), F.col("gap_n"), 2).alias("avg_delivery_gap_days"),
        round_ratio(F.col("late"), F.col("lines"), 1, 100).alias("late_rate_pct"),
    )
