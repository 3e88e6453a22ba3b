"""Dashboard measures at every level that users drill through, from all lines down to one product in one month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.functions.dates import key_month, key_year
from ordergrid.functions.exact import ratio
from ordergrid.functions.labels import is_fraud, is_late
from ordergrid.operators.star import Star
from ordergrid.plans.reports import stuck_statuses
from ordergrid.schema import TOTAL

#: Each path from its top down: a level's name and the column that it adds to those above.
DATE_PATH = {"year": "year", "quarter": "quarter", "month": "month"}
PRODUCT_PATH = {"department": "department_id", "category": "category_id", "product": "product_card_id"}


def _levels() -> list[tuple[int, int]]:
    """Every pair of levels, as the number of columns that it keeps of each path."""
    return [(d, p) for d in range(len(DATE_PATH) + 1) for p in range(len(PRODUCT_PATH) + 1)]


def _first_of_groups(lines: DataFrame) -> DataFrame:
    """``lines`` with ``first_<d>_<p>`` for each pair of levels: whether a line is the first of its order in its group there.

    An order's lines are sorted once for each date level, which puts the
    groups of all product levels side by side.
    """
    products = list(PRODUCT_PATH.values())
    for d in range(len(DATE_PATH) + 1):
        path = [*list(DATE_PATH.values())[:d], *products]
        before = F.lag(F.struct(*path)).over(Window.partitionBy("order_id").orderBy(*path))
        lines = lines.withColumn("before", before)
        firsts = {}
        for p in range(len(products) + 1):
            same = [F.col(f"before.{c}").eqNullSafe(F.col(c)) for c in path[: d + p]]
            firsts[f"first_{d}_{p}"] = ~reduce(Column.__and__, same, F.col("before").isNotNull())
        lines = lines.withColumns(firsts).drop("before")
    return lines


def measure_drilldown(star: Star, buckets: DataFrame) -> DataFrame:
    """One row per pair of levels and group of lines there; a NULL value forms a group of its own.

    Lines meet their order first and so lie together by order. There, each is
    marked where it is the first of its order in a group, which turns distinct
    orders into plain counts. Lines are then summed up per product and month,
    and only these sums are repeated for all pairs of levels.
    """
    orders = star.dim_order.select("order_id", "order_status").join(stuck_statuses(buckets), "order_status", "left")
    orders = orders.select("order_id", is_fraud(F.col("order_status")).alias("fraud"), F.coalesce("stuck", F.lit(False)).alias("stuck"))
    date, late = F.col("order_date_key"), is_late(F.col("delivery_status"))
    lines = star.fact.join(orders, "order_id", "left").select(
        "order_id", *PRODUCT_PATH.values(), "sales", "days_shipping_real", "days_shipping_scheduled", "fraud", "stuck", late.alias("late"),
        key_year(date).cast("int").alias("year"), F.ceil(key_month(date) / 3).cast("int").alias("quarter"), key_month(date).cast("int").alias("month"),
    )
    sums = {
        "lines": F.count(F.lit(1)), "late": F.count_if("late"), "sales": F.sum("sales"), "stuck_sales": F.sum(F.when(F.col("stuck"), F.col("sales"))),
        "actual": F.sum("days_shipping_real"), "arrivals": F.count("days_shipping_real"),
        "promised": F.sum("days_shipping_scheduled"), "promises": F.count("days_shipping_scheduled"),
    }
    counts = {f"orders_{d}_{p}": F.count_if(f"first_{d}_{p}") for d, p in _levels()} | {f"frauds_{d}_{p}": F.count_if(F.col(f"first_{d}_{p}") & F.col("fraud")) for d, p in _levels()}
    finest = _first_of_groups(lines).groupBy(*DATE_PATH.values(), *PRODUCT_PATH.values()).agg(*[value.alias(name) for name, value in (sums | counts).items()])

    def group(d: int, p: int) -> Column:
        kept = [*list(DATE_PATH.values())[:d], *list(PRODUCT_PATH.values())[:p]]
        columns = [(F.col(c) if c in kept else F.lit(None)).cast(t).alias(c) for path, t in ((DATE_PATH, "int"), (PRODUCT_PATH, "bigint")) for c in path.values()]
        names = F.lit(["all", *DATE_PATH][d]).alias("date_level"), F.lit(["all", *PRODUCT_PATH][p]).alias("product_level")
        return F.struct(*names, *columns, F.col(f"orders_{d}_{p}").alias("orders"), F.col(f"frauds_{d}_{p}").alias("frauds"))

    keys = ["date_level", "product_level", *DATE_PATH.values(), *PRODUCT_PATH.values()]
    placed = finest.select(*sums, F.inline(F.array(*[group(d, p) for d, p in _levels()])))
    total = placed.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in ("orders", "frauds", *sums)])
    return total.select(
        *keys, "orders", F.col("sales").cast(TOTAL).alias("total_sales"), ratio(F.col("late"), F.col("lines")).alias("late_rate"),
        (ratio(F.col("actual"), F.col("arrivals")) - ratio(F.col("promised"), F.col("promises"))).alias("delivery_gap"),
        ratio(F.col("frauds"), F.col("orders")).alias("fraud_rate"), F.coalesce("stuck_sales", F.lit(0)).cast(TOTAL).alias("unsettled_value"),
        ratio(F.col("sales").cast(TOTAL), F.col("orders")).alias("avg_order_value"),
    )
