"""The whole dashboard page for one choice of its slicers, from one pass over the fact."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrid.functions.dates import key_month, key_year
from ordergrid.functions.exact import ratio
from ordergrid.functions.labels import at_loss, discount_band, is_late
from ordergrid.operators.star import Star

#: Sums that all measures of the page are made of.
PARTS = {
    "lines": F.count,
    "late": F.count_if,
    "losses": F.count_if,
    "sales": F.sum,
    "late_sales": F.sum,
    "profit": F.sum,
    "promised": F.sum,
    "promises": F.count,
    "actual": F.sum,
    "arrivals": F.count,
}


def _ratio(part: str, whole: str) -> Column:
    return ratio(F.col(part).cast("double"), F.col(whole).cast("double"))


def _panels() -> dict[str, tuple[str | None, dict[str, Column]]]:
    """Each panel's grouping column and measures."""
    late_rate, at_risk = _ratio("late", "lines"), F.coalesce("late_sales", F.lit(0))
    cards = {
        "on_time_rate": 1 - late_rate, "total_sales": F.col("sales"), "total_profit": F.col("profit"), "net_margin": _ratio("profit", "sales"),
        "revenue_at_risk": at_risk, "pct_lines_at_loss": _ratio("losses", "lines"),
    }
    days = {"avg_promised_days": _ratio("promised", "promises"), "avg_actual_days": _ratio("actual", "arrivals")}
    return {
        "cards": (None, cards),
        "shipping_mode": ("shipping_mode", {"late_rate": late_rate, **days}),
        "month": ("month", {"late_rate": late_rate}),
        "segment": ("customer_segment", {"revenue_at_risk": at_risk}),
        "discount_band": ("discount_band", {"avg_profit_per_line": _ratio("profit", "lines")}),
    }


def _sums(is_line: bool) -> list[Column]:
    """``PARTS`` of fact lines, or added up from sums."""
    late, sales = is_late(F.col("delivery_status")), F.col("sales")
    of = {
        "lines": F.lit(1), "late": late, "losses": at_loss(F.col("order_item_profit")), "sales": sales, "late_sales": F.when(late, sales),
        "profit": F.col("order_item_profit"), "promised": F.col("days_shipping_scheduled"), "promises": F.col("days_shipping_scheduled"),
        "actual": F.col("days_shipping_real"), "arrivals": F.col("days_shipping_real"),
    }
    return [(add(of[name]) if is_line else F.sum(name)).alias(name) for name, add in PARTS.items()]


def dashboard_page(
    star: Star,
    years: Collection[int] | None = None,
    markets: Collection[str] | None = None,
    segments: Collection[str] | None = None,
    shipping_modes: Collection[str] | None = None,
    categories: Column | Collection[str] | None = None,
) -> DataFrame:
    """One row per (panel, item, measure) over the lines that meet all slicers; a slicer of None keeps every line.

    ``categories`` is a list of names or a condition on ``category_name``. A
    line counts once, however many of its category's names match.

    The fact meets only the order and customer dimensions, and only if their
    slicer or panel needs them. It is then summed per day, mode, segment, band
    and category, a table whose size doesn't grow with the lines. All panels
    are grouping sets of that table, and categories are sliced there.
    """
    lines = star.fact
    if years is not None:
        lines = lines.where(key_year(F.col("order_date_key")).isin(*years))
    if shipping_modes is not None:
        lines = lines.where(F.col("shipping_mode").isin(*shipping_modes))
    if markets is not None:
        lines = lines.join(star.dim_order.where(F.col("market").isin(*markets)).select("order_id"), "order_id", "left_semi")
    customers = star.dim_customer.select("customer_id", "customer_segment")
    if segments is not None:
        customers = customers.where(F.col("customer_segment").isin(*segments))
    lines = lines.join(customers, "customer_id", "left" if segments is None else "inner")

    date = F.col("order_date_key")
    month = F.when(date.isNotNull(), F.format_string("%04d-%02d", key_year(date), key_month(date)))
    keys = [month.alias("month"), "shipping_mode", "customer_segment", discount_band(F.col("order_item_discount_rate")).alias("discount_band"), "category_id"]
    summed = lines.groupBy(*keys).agg(*_sums(is_line=True))
    if categories is not None:
        wanted = categories if isinstance(categories, Column) else F.col("category_name").isin(*categories)
        summed = summed.join(star.dim_category.where(wanted).select("category_id"), "category_id", "left_semi")

    panels = _panels()
    groups = [column for column, _ in panels.values() if column]
    sets = [[F.col(column)] if column else [] for column, _ in panels.values()]
    totals = summed.groupingSets(sets, *[F.col(c) for c in groups]).agg(F.grouping_id().alias("set"), *_sums(is_line=False))
    rows = F.lit(None)
    for panel, (column, measures) in panels.items():
        # in the grouping id, the first column is the highest bit, and a column that is grouped by has 0
        own = sum(1 << (len(groups) - 1 - i) for i, c in enumerate(groups) if c != column)
        item = F.col(column) if column else F.lit("all")
        values = [F.struct(F.lit(panel).alias("panel"), item.alias("item"), F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in measures.items()]
        rows = F.when(F.col("set") == own, F.array(*values)).otherwise(rows)
    return totals.select(F.inline(rows))
