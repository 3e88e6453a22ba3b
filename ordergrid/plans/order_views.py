"""Wide and rolled-up views of current order lines, rankings, scorecards and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.functions.exact import ratio
from ordergrid.functions.labels import at_loss, is_late
from ordergrid.operators.star import Star
from ordergrid.schema import TOTAL


def wide_order_lines(star: Star) -> DataFrame:
    """One denormalised row per fact line (two per line whose category id has two names)."""
    return (
        star.fact.select(
            "order_item_id", "order_id", "customer_id", "product_card_id", "category_id", "sales",
            "order_item_profit", "delivery_status", "shipping_mode",
        )
        .join(star.dim_order.select("order_id", "market", "order_country", "order_status", "order_date"), "order_id", "left")
        .join(star.dim_customer.select("customer_id", "customer_segment"), "customer_id", "left")
        .join(star.dim_product.select("product_card_id", "product_name"), "product_card_id", "left")
        .join(star.dim_category, "category_id", "left")
        .select(
            "order_item_id", "order_id", "sales", "order_item_profit", "delivery_status", "shipping_mode", "market",
            "order_country", "order_status", "customer_segment", "product_name", "category_name", "order_date",
        )
    )


def order_level_rollup(fact: DataFrame) -> DataFrame:
    """One row per order: lines, units, sales, profit, any late line, loss, smallest customer."""
    t = fact.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_item_quantity").cast("bigint").alias("units"),
        F.sum("sales").cast(TOTAL).alias("sales"),
        F.sum("order_item_profit").cast(TOTAL).alias("profit"),
        F.max(is_late(F.col("delivery_status"))).alias("any_late"),
    )
    return t.withColumn("at_loss", at_loss(F.col("profit")))


def top_customers_revenue_at_risk(star: Star, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most sales on late lines, ties by customer id.

    The per-customer totals are ranked with a global sort limited to ``k``
    rows, which Spark runs as a per-partition top-k and a final merge of at
    most ``k`` rows per partition.
    """
    late = is_late(F.col("delivery_status"))
    per_customer = star.fact.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(late, F.col("sales"))), F.lit(0)).cast(TOTAL).alias("revenue_at_risk"),
        F.sum("sales").cast(TOTAL).alias("total_sales"),
    )
    top = per_customer.orderBy(F.col("revenue_at_risk").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue_at_risk").desc_nulls_last(), F.col("customer_id").asc()))
    )
    return ranked.join(star.dim_customer.select("customer_id", "customer_segment"), "customer_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "customer_segment", "revenue_at_risk", "total_sales"
    )


def product_loss_ranking(star: Star) -> DataFrame:
    """Loss-making products ranked by total loss, with their share of loss lines.

    Products form a fixed catalogue (a few hundred ids), so the ranking
    window sees only that many rows.
    """
    per_product = star.fact.groupBy("product_card_id").agg(
        F.sum("order_item_profit").cast(TOTAL).alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(at_loss(F.col("order_item_profit"))).alias("loss_lines"),
    )
    losing = per_product.where(F.col("total_profit") < 0)
    ranked = losing.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_profit").asc(), F.col("product_card_id").asc()))
    )
    return ranked.join(star.dim_product.select("product_card_id", "product_name"), "product_card_id", "left").select(
        F.col("rank").cast("int").alias("rank"),
        "product_card_id",
        "product_name",
        "total_profit",
        "lines",
        ratio(F.col("loss_lines"), F.col("lines")).alias("loss_line_share"),
    )


def monthly_market_scorecard(star: Star) -> DataFrame:
    """Per order month and market: lines, sales, margin, late rate and change in sales.

    The change compares with the same market's latest earlier month present;
    the window is partitioned by market and sees one row per month.
    """
    lines = star.fact.join(star.dim_order.select("order_id", "market", "order_date"), "order_id").where(
        F.col("order_date").isNotNull() & F.col("market").isNotNull()
    )
    t = lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").cast(TOTAL).alias("sales"),
        ratio(F.sum("order_item_profit"), F.sum("sales")).alias("net_margin"),
        ratio(F.count_if(is_late(F.col("delivery_status"))), F.count(F.lit(1))).alias("late_rate"),
    )
    prev = F.lag("sales").over(Window.partitionBy("market").orderBy("year", "month"))
    return t.withColumn("sales_change", (F.col("sales") - prev).cast(TOTAL))


def customer_first_order_cohorts(star: Star) -> DataFrame:
    """Customers by month of first order: how many came back later, and late first orders.

    Orders are reduced to one row each (customer, date, late) before the
    per-customer steps, so every shuffle after the first is order-sized.
    """
    # Joining the order dimension first leaves lines partitioned by order id,
    # so reducing them to one row per order needs no further shuffle.
    orders = (
        star.fact.select("order_id", "customer_id", "delivery_status")
        .join(star.dim_order.select("order_id", "order_date"), "order_id")
        .where(F.col("order_date").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(F.max(is_late(F.col("delivery_status"))).alias("late"), F.max("order_date").alias("order_date"))
    )
    month_index = F.year("order_date") * 12 + F.month("order_date")
    per_customer = orders.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id", "late")).alias("first"),
        F.max(month_index).alias("last_month"),
    )
    first_month = F.year("first.order_date") * 12 + F.month("first.order_date")
    flagged = per_customer.select(
        F.year("first.order_date").alias("year"),
        F.month("first.order_date").alias("month"),
        (F.col("last_month") > first_month).alias("returned"),
        F.col("first.late").alias("first_late"),
    )
    return flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("returned").alias("returned"),
        F.count_if("first_late").alias("first_late"),
        F.count_if(F.col("returned") & F.col("first_late")).alias("returned_after_late"),
    )
