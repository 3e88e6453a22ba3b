"""Searching for causes: which attributes explain bad outcomes, and which months hold an unusual mix of orders."""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.functions.labels import at_loss, discount_band, is_fraud, is_late
from ordergrid.operators.history import month_start
from ordergrid.operators.star import Star
from ordergrid.plans.reports import stuck_statuses

#: Attributes of a line that may explain its outcome, by alphabet.
DRIVERS = ["category_id", "customer_segment", "discount_band", "market", "payment_type", "product_card_id", "shipping_mode", "weekday"]
OUTCOMES = ["late", "loss", "fraud", "stuck"]
#: Attributes whose mix of values is watched from month to month.
MIX = [
    "payment_type", "shipping_mode", "delivery_status", "category_id", "product_card_id", "discount_band", "order_status", "market", "customer_segment",
]


def _lines(star: Star, orders: DataFrame, how: str) -> DataFrame:
    """Fact lines with discount band and customer segment, then joined with ``orders``, so that they end up together by order."""
    lines = star.fact.withColumn("discount_band", discount_band(F.col("order_item_discount_rate")))
    return lines.join(star.dim_customer.select("customer_id", "customer_segment"), "customer_id", "left").join(orders, "order_id", how)


def outcome_drivers(star: Star, buckets: DataFrame) -> DataFrame:
    """How much of each outcome's variance every attribute and every pair of attributes explains.

    ``explained`` is the variance between groups over the whole variance, from
    0 to 1; NULL if all lines have the same outcome. Lines are counted once per
    combination of all attributes, a table that stops growing long before the
    lines do. All attributes and pairs are grouping sets of it.
    """
    orders = star.dim_order.select("order_id", "market", "order_status").join(stuck_statuses(buckets), "order_status", "left")
    weekday = F.weekday(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd"))
    flags = {
        "late": is_late(F.col("delivery_status")), "loss": at_loss(F.col("order_item_profit")),
        "fraud": is_fraud(F.col("order_status")), "stuck": F.coalesce("stuck", F.lit(False)),
    }
    lines = _lines(star, orders, "left").withColumn("weekday", weekday)
    combined = lines.groupBy(*DRIVERS).agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(flags[o]).alias(o) for o in OUTCOMES])

    sets = [*((d,) for d in DRIVERS), *combinations(DRIVERS, 2)]
    groups = combined.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(d) for d in DRIVERS])
    groups = groups.agg(F.grouping_id().alias("set"), *[F.sum(c).alias(c) for c in ("lines", *OUTCOMES)])
    squares = [F.sum(F.col(o).cast("double") * F.col(o) / F.col("lines")).alias(f"{o}_squares") for o in OUTCOMES]
    totals = groups.groupBy("set").agg(F.count(F.lit(1)).alias("groups"), *[F.sum(c).alias(c) for c in ("lines", *OUTCOMES)], *squares)

    def explained(outcome: str) -> Column:
        true = F.col(outcome).cast("double")
        between, whole = F.col(f"{outcome}_squares") - true * true / F.col("lines"), true * (F.col("lines") - true) / F.col("lines")
        return F.when(whole > 0, F.least(F.greatest(between / whole, F.lit(0.0)), F.lit(1.0)))

    def names(attributes: tuple[str, ...]) -> Column:
        return F.struct(F.lit(attributes[0]).alias("attribute_1"), F.lit(attributes[1] if len(attributes) > 1 else None).cast("string").alias("attribute_2"))

    # in the grouping id, the first column is the highest bit, and a column that is grouped by has 0
    ids = {sum(1 << (len(DRIVERS) - 1 - i) for i, d in enumerate(DRIVERS) if d not in s): s for s in sets}
    named = reduce(lambda found, i: found.when(F.col("set") == i, names(ids[i])), ids, F.when(F.lit(False), names(sets[0])))
    results = F.array(*[F.struct(F.lit(o).alias("outcome"), explained(o).alias("explained")) for o in OUTCOMES])
    rows = totals.select(named.alias("own"), "groups", F.inline(results))
    return rows.select("outcome", "own.attribute_1", "own.attribute_2", "groups", "explained")


def _of_attribute(attribute: str, held: Column) -> Column:
    return F.struct(F.lit(attribute).alias("attribute"), held["value"].alias("value"))


def monthly_mix_drift(star: Star) -> DataFrame:
    """For every month and attribute, how far the mix of its orders departs from that of all earlier months.

    An order counts once for each value on its lines. ``distance`` is half the
    summed difference of the values' shares, ``chi_square`` Pearson's statistic
    of both periods' counts; the first month has neither. Values missing from
    a month enter both sums through what they held together before, so months
    are never filled up with all values known. Each order's values are gathered
    in small sets where its lines lie, and leave it as counts.
    """
    orders = star.dim_order.where("order_date IS NOT NULL").select("order_id", "market", "order_status", month_start(F.col("order_date")).alias("order_month"))
    # a set leaves out NULL, but not a struct that holds it
    sets = [F.collect_set(F.struct(F.col(a).cast("string").alias("value"))).alias(a) for a in MIX]
    per_order = _lines(star, orders, "inner").groupBy("order_id", "order_month").agg(*sets)
    values = F.flatten(F.array(*[F.transform(a, partial(_of_attribute, a)) for a in MIX]))
    held = per_order.select("order_month", F.inline(values))
    counts = held.groupBy("order_month", "attribute", "value").agg(F.count(F.lit(1)).alias("now"))
    earlier = Window.partitionBy("attribute", "value").orderBy("order_month").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("now").over(earlier), F.lit(0)))

    past = Window.partitionBy("attribute").orderBy("order_month")
    months = counts.groupBy("order_month", "attribute").agg(F.sum("now").alias("all_now"), F.count_if(F.col("before") == 0).alias("new_values"))
    months = months.select(
        "order_month", "attribute", F.col("all_now").cast("double").alias("all_now"), F.sum("new_values").over(past).alias("value_count"),
        F.sum("all_now").over(past.rowsBetween(Window.unboundedPreceding, -1)).cast("double").alias("all_before"),
        # an order has one market
        F.max(F.when(F.col("attribute") == "market", F.col("all_now"))).over(Window.partitionBy("order_month")).alias("orders"),
    )
    now, before, all_now, all_before = (F.col(c) for c in ("now", "before", "all_now", "all_before"))
    crossed = now * all_before - before * all_now
    sums = counts.join(months, ["order_month", "attribute"]).groupBy("order_month", "attribute", "orders", "value_count", "all_now", "all_before").agg(
        F.sum(F.abs(now / all_now - before / all_before)).alias("moved"), F.sum("before").alias("known"),
        F.sum(crossed * crossed / (all_now * all_before * (now + before))).alias("squares"),
    )
    missing = all_before - F.col("known")
    return sums.select(
        "order_month", "attribute", "orders", "value_count",
        ((F.col("moved") + missing / all_before) / 2).alias("distance"), (F.col("squares") + missing * all_now / all_before).alias("chi_square"),
    )
