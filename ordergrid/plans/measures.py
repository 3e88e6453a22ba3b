"""Dashboard measures and the panels built from them.

A measure is a named aggregate ``Column`` over fact lines, evaluated under
any grouping and filter by ``evaluate``. Values are unrounded and rates are
fractions. Conditional counts and sums give 0 on an empty slice; ratios over
nothing give NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrid.functions.dates import key_month, key_year
from ordergrid.functions.exact import ratio
from ordergrid.functions.labels import at_loss, discount_band, is_fraud, is_late
from ordergrid.operators.star import Star
from ordergrid.schema import STUCK_STATUSES, TOTAL


def _late() -> Column:
    return is_late(F.col("delivery_status"))


def _sum(c: Column) -> Column:
    return F.sum(c).cast(TOTAL)


def _sum_if(cond: Column, c: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast(TOTAL)


def total_order_lines() -> Column:
    return F.count(F.lit(1))


def total_orders() -> Column:
    return F.count_distinct("order_id")


def total_sales() -> Column:
    return _sum(F.col("sales"))


def total_profit() -> Column:
    return _sum(F.col("order_item_profit"))


def late_deliveries() -> Column:
    return F.count_if(_late())


def revenue_at_risk() -> Column:
    return _sum_if(_late(), "sales")


def lines_at_loss() -> Column:
    return F.count_if(at_loss(F.col("order_item_profit")))


def fraud_orders() -> Column:
    """Distinct orders whose order status is exactly 'SUSPECTED_FRAUD' (needs ``order_status``)."""
    return F.count_distinct(F.when(is_fraud(F.col("order_status")), F.col("order_id")))


def unsettled_order_value() -> Column:
    """Sales of lines whose order is stuck in the pipeline (needs ``order_status``)."""
    return _sum_if(F.col("order_status").isin(*STUCK_STATUSES), "sales")


# Every measure by its dashboard name. Composite measures are built from their parts.
MEASURES: dict[str, Callable[[], Column]] = {
    "total_order_lines": total_order_lines,
    "total_orders": total_orders,
    "total_sales": total_sales,
    "total_profit": total_profit,
    "net_margin": lambda: ratio(total_profit(), total_sales()),
    "avg_profit_per_line": lambda: ratio(F.sum("order_item_profit"), total_order_lines()),
    "late_deliveries": late_deliveries,
    "late_delivery_rate": lambda: ratio(late_deliveries(), total_order_lines()),
    "on_time_delivery_rate": lambda: F.lit(1.0) - ratio(late_deliveries(), total_order_lines()),
    "avg_promised_days": lambda: F.avg("days_shipping_scheduled").cast("double"),
    "avg_actual_days": lambda: F.avg("days_shipping_real").cast("double"),
    "delivery_gap_days": lambda: (F.avg("days_shipping_real") - F.avg("days_shipping_scheduled")).cast("double"),
    "revenue_at_risk": revenue_at_risk,
    "revenue_at_risk_share": lambda: ratio(revenue_at_risk(), total_sales()),
    "lines_at_loss": lines_at_loss,
    "lines_at_loss_share": lambda: ratio(lines_at_loss(), total_order_lines()),
    "avg_discount_rate": lambda: ratio(F.sum("order_item_discount_rate"), F.count("order_item_discount_rate")),
    "total_discount": lambda: _sum(F.col("order_item_discount")),
    "fraud_orders": fraud_orders,
    "fraud_rate": lambda: ratio(fraud_orders(), total_orders()),
    "unsettled_order_value": unsettled_order_value,
    "avg_order_value": lambda: ratio(total_sales(), total_orders()),
}

# Where each sliceable attribute comes from: a fact column, or a dimension
# reached through a declared key (category straight from the fact, never via product).
_ATTRIBUTE_SOURCES = {
    "market": ("dim_order", "order_id"),
    "order_country": ("dim_order", "order_id"),
    "order_region": ("dim_order", "order_id"),
    "order_status": ("dim_order", "order_id"),
    "customer_segment": ("dim_customer", "customer_id"),
    "customer_country": ("dim_customer", "customer_id"),
    "category_name": ("dim_category", "category_id"),
    "department_name": ("dim_department", "department_id"),
    "product_name": ("dim_product", "product_card_id"),
}
_DATE_ATTRIBUTES = {"year", "quarter", "month", "month_name", "day_of_week", "is_weekend", "full_date"}
_DATE_ROLES = {"order": "order_date_key", "ship": "shipping_date_key"}


def attach(star: Star, attributes: Sequence[str], date_role: str = "order", how: str = "left") -> DataFrame:
    """Fact lines with the requested dimension attributes, joining only the dimensions needed.

    Lines without a matching dimension row keep NULL attributes under a left
    join. Dimensions whose size is fixed by the business (dates, categories,
    departments) are small, and adaptive execution broadcasts them at run time.
    """
    lines = star.fact
    needed: dict[str, list[str]] = {}
    for a in attributes:
        if a in _ATTRIBUTE_SOURCES and a not in lines.columns:
            table, key = _ATTRIBUTE_SOURCES[a]
            needed.setdefault(table, [key]).append(a)
    for table, cols in needed.items():
        lines = lines.join(star.table(table).select(*dict.fromkeys(cols)), cols[0], how)
    dated = [a for a in attributes if a in _DATE_ATTRIBUTES]
    if dated:
        key = _DATE_ROLES[date_role]
        days = star.dim_date.select(F.col("date_key").alias(key), *dated)
        lines = lines.join(days, key, how)
    if "discount_band" in attributes:
        lines = lines.withColumn("discount_band", discount_band(F.col("order_item_discount_rate")))
    return lines


def sliced_lines(
    star: Star, shown: Sequence[str], filters: Mapping[str, Sequence] | None = None, date_role: str = "order"
) -> DataFrame:
    """Fact lines with the ``shown`` attributes that meet all ``filters`` (attribute to allowed values)."""
    filters = dict(filters or {})
    # a key can have several names (categories do): a semi-join keeps each line once
    slicers = [a for a in filters if a in _ATTRIBUTE_SOURCES and a not in shown and a not in star.fact.columns]
    lines = attach(star, list(dict.fromkeys([*shown, *(a for a in filters if a not in slicers)])), date_role)
    for attribute, values in filters.items():
        if attribute in slicers:
            table, key = _ATTRIBUTE_SOURCES[attribute]
            lines = lines.join(star.table(table).where(F.col(attribute).isin(*values)).select(key), key, "left_semi")
        else:
            lines = lines.where(F.col(attribute).isin(*values))
    return lines


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence] | None = None,
    date_role: str = "order",
) -> DataFrame:
    """Measures by any attributes, sliced by attribute values.

    ``filters`` maps an attribute to its allowed values; slicers flow from the
    dimension to the fact. ``date_role`` dates lines by order or ship date.
    """
    needs_status = any(m in ("fraud_orders", "fraud_rate", "unsettled_order_value") for m in measures)
    lines = sliced_lines(star, list(by) + (["order_status"] if needs_status else []), filters, date_role)
    aggs = [MEASURES[m]().alias(m) for m in measures]
    return lines.groupBy(*by).agg(*aggs) if by else lines.agg(*aggs)


def late_deliveries_by_ship_date(star: Star, by: Sequence[str] = ("year", "month"), filters=None) -> DataFrame:
    """Late lines with date groups and date filters bound to the shipping date instead of the order date."""
    return evaluate(star, ["late_deliveries"], by, filters, date_role="ship")


# Panels


def kpi_cards(star: Star, filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Headline cards: on-time rate, sales, profit, margin, revenue at risk, loss share."""
    out = evaluate(
        star,
        ["on_time_delivery_rate", "total_sales", "total_profit", "net_margin", "revenue_at_risk", "lines_at_loss_share"],
        filters=filters,
    )
    return out.select(
        F.col("on_time_delivery_rate").alias("on_time_rate"),
        "total_sales",
        "total_profit",
        "net_margin",
        "revenue_at_risk",
        F.col("lines_at_loss_share").alias("pct_lines_at_loss"),
    )


def shipping_mode_panel(star: Star, filters=None) -> DataFrame:
    out = evaluate(star, ["late_delivery_rate", "avg_promised_days", "avg_actual_days"], ["shipping_mode"], filters)
    return out.withColumnRenamed("late_delivery_rate", "late_rate")


def monthly_panel(star: Star, filters=None) -> DataFrame:
    """Late rate per month of the line's own order date (the fact's key)."""
    out = evaluate(star, ["total_order_lines", "late_delivery_rate"], ["year", "month"], filters)
    return out.select(
        "year", "month", F.col("total_order_lines").alias("lines"), F.col("late_delivery_rate").alias("late_rate")
    )


def segment_risk_panel(star: Star, filters=None) -> DataFrame:
    return evaluate(star, ["revenue_at_risk", "revenue_at_risk_share"], ["customer_segment"], filters)


def discount_panel(star: Star, filters=None) -> DataFrame:
    """Average profit per band with every line in the denominator, NULL profits included."""
    out = evaluate(star, ["total_order_lines", "avg_profit_per_line"], ["discount_band"], filters)
    return out.select("discount_band", F.col("total_order_lines").alias("lines"), "avg_profit_per_line")


def geography_panel(star: Star, filters=None) -> DataFrame:
    """Late rate per (market, destination country), plus one row per market."""
    rolled = sliced_lines(star, ["market", "order_country"], filters).rollup("market", "order_country").agg(
        F.grouping_id().alias("gid"),
        total_order_lines().alias("lines"),
        MEASURES["late_delivery_rate"]().alias("late_rate"),
    )
    return rolled.where(F.col("gid") < 3).select(
        F.when(F.col("gid") == 0, "country").otherwise("market").alias("level"),
        "market",
        "order_country",
        "lines",
        "late_rate",
    )


def category_matrix(star: Star) -> DataFrame:
    """Per category name as stored (inner join, ids with two names count under both), unrounded."""
    lines = star.fact.join(star.dim_category, "category_id")
    return lines.groupBy("category_name").agg(
        total_sales().alias("total_sales"),
        total_profit().alias("total_profit"),
        MEASURES["net_margin"]().alias("net_margin"),
        MEASURES["avg_order_value"]().alias("avg_order_value"),
        MEASURES["late_delivery_rate"]().alias("late_rate"),
    )


def late_by_date_role(star: Star) -> DataFrame:
    """Late lines per month, counted once by order date and once by shipping date.

    One pass: each late line contributes one (role, key) pair per non-NULL key.
    """
    late = star.fact.where(_late()).select("order_date_key", "shipping_date_key")
    roles = late.select(
        F.explode(
            F.array(
                F.struct(F.lit("order").alias("role"), F.col("order_date_key").alias("key")),
                F.struct(F.lit("ship").alias("role"), F.col("shipping_date_key").alias("key")),
            )
        ).alias("r")
    ).where(F.col("r.key").isNotNull())
    return (
        roles.groupBy(key_year(F.col("r.key")).alias("year"), key_month(F.col("r.key")).alias("month"))
        .agg(
            F.count_if(F.col("r.role") == "order").alias("late_by_order_date"),
            F.count_if(F.col("r.role") == "ship").alias("late_by_ship_date"),
        )
    )


def measure_slices(star: Star) -> DataFrame:
    """Core measures per order year, market, customer segment and shipping mode.

    Two-level aggregation: lines are first combined per (slice, order), which
    makes distinct-order counts plain counts, then per slice. Additive columns
    sum to the unsliced totals.
    """
    # Customers join first and orders last, so lines arrive partitioned by order id,
    # which the per-(slice, order) aggregate below reuses without another shuffle.
    lines = attach(star, ["customer_segment", "market", "order_status"]).withColumn(
        "year", key_year(F.col("order_date_key"))
    )
    slice_keys = ["year", "market", "customer_segment", "shipping_mode"]
    late = _late()
    per_order = lines.groupBy(*slice_keys, "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("order_item_profit").alias("profit"),
        F.count_if(late).alias("late_lines"),
        F.sum("days_shipping_scheduled").alias("sched_sum"),
        F.count("days_shipping_scheduled").alias("sched_n"),
        F.sum("days_shipping_real").alias("real_sum"),
        F.count("days_shipping_real").alias("real_n"),
        F.sum(F.when(late, F.col("sales"))).alias("late_sales"),
        F.count_if(at_loss(F.col("order_item_profit"))).alias("loss_lines"),
        F.sum("order_item_discount").alias("discount"),
        F.sum("order_item_discount_rate").alias("rate_sum"),
        F.count("order_item_discount_rate").alias("rate_n"),
        F.max(is_fraud(F.col("order_status"))).alias("fraud"),
    )
    t = per_order.groupBy(*slice_keys).agg(
        F.sum("lines").alias("order_lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("sales").cast(TOTAL).alias("total_sales"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
        F.sum("late_lines").alias("late_lines"),
        F.sum("sched_sum").alias("sched_sum"),
        F.sum("sched_n").alias("sched_n"),
        F.sum("real_sum").alias("real_sum"),
        F.sum("real_n").alias("real_n"),
        F.coalesce(F.sum("late_sales"), F.lit(0)).cast(TOTAL).alias("revenue_at_risk"),
        F.sum("loss_lines").alias("lines_at_loss"),
        F.sum("discount").cast(TOTAL).alias("total_discount"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("rate_n").alias("rate_n"),
        F.count_if("fraud").alias("fraud_orders"),
    )
    return t.select(
        *slice_keys,
        F.col("order_lines").cast("bigint").alias("order_lines"),
        "orders",
        "total_sales",
        "total_profit",
        ratio(F.col("total_profit"), F.col("total_sales")).alias("net_margin"),
        F.col("late_lines").cast("bigint").alias("late_lines"),
        ratio(F.col("late_lines"), F.col("order_lines")).alias("late_rate"),
        ratio(F.col("sched_sum"), F.col("sched_n")).alias("avg_promised_days"),
        ratio(F.col("real_sum"), F.col("real_n")).alias("avg_actual_days"),
        "revenue_at_risk",
        F.col("lines_at_loss").cast("bigint").alias("lines_at_loss"),
        "total_discount",
        ratio(F.col("rate_sum"), F.col("rate_n")).alias("avg_discount_rate"),
        "fraud_orders",
        ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_value"),
    )
