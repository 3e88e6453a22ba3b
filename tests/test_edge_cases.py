"""Hand-made rows that pin down rounding, bands, buckets, keys and parsing."""

from decimal import Decimal

from pyspark.sql import functions as F

from ordergrid.functions.dates import parse_export_timestamp
from ordergrid.functions.exact import round_ratio
from ordergrid.functions.labels import discount_band
from ordergrid.operators.clean import duplicate_column_probe
from ordergrid.operators.star import current_star, export_star
from ordergrid.plans import diagnostics, measures, reports
from tests.rows import export_frame


def test_round_ratio_is_exact_half_up(spark):
    df = spark.createDataFrame([(23, 80), (1, 8), (-1, 8), (2, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r.v for r in df.select(round_ratio(F.col("a"), F.col("b"), 1, 100).alias("v")).collect()]
    # 23/80 = 28.75% rounds up to 28.8 (doubles give 28.7); -12.5 rounds away from zero.
    assert got == [28.8, 12.5, -12.5, 66.7, 0.0, None]
    money = spark.createDataFrame([(Decimal("1.005"), Decimal("1.00"))], "a decimal(12,3), b decimal(12,2)")
    assert money.select(round_ratio(F.col("b"), F.lit(8), 3).alias("v")).first().v == 0.125


def test_discount_bands(spark):
    rates = ["0", "0.10", "0.1001", "0.20", "0.30", "-0.01", None]
    df = spark.createDataFrame([(r,) for r in rates], "r string").select(F.col("r").cast("decimal(6,4)").alias("r"))
    got = [row.b for row in df.select(discount_band(F.col("r")).alias("b")).collect()]
    assert got == ["0%", "1-10%", "11-20%", "11-20%", "21-25%", "1-10%", "21-25%"]


def test_date_text_parsing(spark):
    texts = ["1/31/2018 22:56", "12/1/2016 7:05", "not a date", "TBD", "", None, "2/30/2017 10:00", "31/31/2016 25:61", "00/00/0000 0:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_export_timestamp(F.col("t")).alias("p")).collect()]
    assert str(got[0]) == "2018-01-31 22:56:00"
    assert str(got[1]) == "2016-12-01 07:05:00"
    assert got[2:] == [None] * 7


def test_delivery_rates_round_exactly(spark):
    # 23 late lines of 80: 28.75% -> 28.8.
    rows = [{"delivery_status": "Late delivery" if i <= 23 else "Advance shipping"} for i in range(1, 81)]
    star = current_star(export_frame(spark, rows))
    r = reports.delivery_reliability(star.fact).first()
    assert r.status_late_pct == 28.8
    mode = reports.lateness_by_mode(star.fact).first()
    assert mode.late_pct == 28.8 and mode.lines == 80


def test_monthly_change_uses_unrounded_rates(spark):
    # January 26/259 = 10.04%, no February, March 26/256 = 10.16%: the change rounds to 0.1,
    # not to the difference of the rounded rates (0.2).
    jan = [{"order_date": "1/15/2016 10:00", "delivery_status": "Late delivery" if i < 26 else "Advance shipping"} for i in range(259)]
    mar = [{"order_date": "3/15/2016 10:00", "delivery_status": "Late delivery" if i < 26 else "Advance shipping"} for i in range(256)]
    rows = [dict(r, order_item_id=i + 1, order_id=5000 + i) for i, r in enumerate(jan + mar)]
    out = reports.monthly_late_change(current_star(export_frame(spark, rows))).collect()
    assert [(r.month, r.late_pct) for r in out] == [(1, 10.0), (3, 10.2)]
    assert out[1].prev_month_late_pct == 10.0 and out[1].change_pts == 0.1


def test_current_star_keeps_newest_version_and_first_order_row(spark):
    rows = [
        {"order_item_id": 1, "order_status": "PENDING", "ingest_time_offset": 0},
        {"order_item_id": 1, "order_status": "COMPLETE", "ingest_time_offset": 60},
        {"order_item_id": 1, "order_status": "COMPLETE", "ingest_time_offset": 60},
    ]
    import datetime

    base = datetime.datetime(2016, 3, 1)
    for r in rows:
        r["ingest_time"] = base + datetime.timedelta(minutes=r.pop("ingest_time_offset"))
        r["order_id"] = 77
    star = current_star(export_frame(spark, rows))
    assert star.fact.count() == 1
    # The order dimension takes its first row among current rows: the re-sent COMPLETE row.
    assert star.dim_order.first().order_status == "COMPLETE"
    full = export_star(export_frame(spark, rows))
    assert full.fact.count() == 3
    assert full.dim_order.first().order_status == "PENDING"


def test_first_row_wins_even_when_null(spark):
    rows = [
        {"order_item_id": 1, "customer_id": 9, "customer_city": None, "customer_zipcode": None},
        {"order_item_id": 2, "customer_id": 9, "customer_city": "Caguas", "customer_zipcode": 725.0},
    ]
    c = export_star(export_frame(spark, rows)).dim_customer.first()
    assert c.customer_city is None and c.customer_zipcode == -1


def test_unknown_and_null_status_are_lost(spark):
    rows = [
        {"order_item_id": 1, "order_id": 1, "order_status": "COMPLETE"},
        {"order_item_id": 2, "order_id": 2, "order_status": "Complete "},
        {"order_item_id": 3, "order_id": 3, "order_status": None},
        {"order_item_id": 4, "order_id": 4, "order_status": "PENDING"},
    ]
    buckets = spark.createDataFrame(
        [("COMPLETE", "Settled"), ("PENDING", "Stuck in pipeline")], "order_status string, pipeline_bucket string"
    )
    out = {r.order_status: r.pipeline_bucket for r in reports.order_status_value(current_star(export_frame(spark, rows)), buckets).collect()}
    assert out == {"COMPLETE": "Settled", "Complete ": "Lost", None: "Lost", "PENDING": "Stuck in pipeline"}


def test_fraud_order_with_three_lines_counts_once(spark):
    rows = [{"order_item_id": i, "order_id": 9, "type": "TRANSFER", "order_status": "SUSPECTED_FRAUD"} for i in (1, 2, 3)]
    rows.append({"order_item_id": 4, "order_id": 10, "type": "TRANSFER"})
    r = reports.payment_fraud(current_star(export_frame(spark, rows))).first()
    assert (r.orders, r.fraud_orders, r.fraud_rate_pct) == (2, 1, 50.0)


def test_zero_sales_category_has_null_margin(spark):
    rows = [{"order_item_id": 1, "sales": 0.0, "order_profit_per_order": 0.0}]
    star = current_star(export_frame(spark, rows))
    assert reports.category_performance(star).first().net_margin_pct is None
    assert measures.category_matrix(star).first().net_margin is None


def test_late_line_counts_in_order_month_and_ship_month(spark):
    rows = [{"order_item_id": 1, "delivery_status": "Late delivery", "order_date": "1/31/2016 10:00", "shipping_date": "2/2/2016 10:00"}]
    out = {(r.year, r.month): (r.late_by_order_date, r.late_by_ship_date) for r in measures.late_by_date_role(current_star(export_frame(spark, rows))).collect()}
    assert out == {(2016, 1): (1, 0), (2016, 2): (0, 1)}


def test_duplicate_probe_drops_only_above_threshold(spark):
    agree = [{"order_item_id": i, "sales_per_customer": 100.0} for i in range(1, 101)]
    almost = [dict(r) for r in agree]
    almost[0]["sales_per_customer"] = 5.0
    probe = lambda rows: {r.left_column: r for r in duplicate_column_probe(export_frame(spark, rows)).collect()}
    assert probe(almost)["sales_per_customer"].agree_share == 0.99
    assert probe(almost)["sales_per_customer"].dropped is False
    assert probe(agree)["sales_per_customer"].dropped is True


def test_capture_window_flags_collapse(spark):
    rows = []
    n = 0
    for month, orders in [(1, 10), (2, 10), (3, 10), (4, 4), (5, 10)]:
        for _ in range(orders):
            n += 1
            rows.append({"order_item_id": n, "order_id": n, "order_date": f"{month}/10/2016 10:00"})
    out = diagnostics.capture_window(current_star(export_frame(spark, rows))).orderBy("month").collect()
    assert [r.low for r in out] == [False, False, False, True, False]
    assert [r.in_window for r in out] == [True, True, True, False, False]


def test_capture_window_skips_missing_calendar_months(spark):
    # Months 1, 2 and 6: June's three previous calendar months (3-5) hold no orders.
    rows = []
    n = 0
    for month, orders in [(1, 10), (2, 10), (6, 1)]:
        for _ in range(orders):
            n += 1
            rows.append({"order_item_id": n, "order_id": n, "order_date": f"{month}/10/2016 10:00"})
    out = diagnostics.capture_window(current_star(export_frame(spark, rows))).orderBy("month").collect()
    assert [r.trailing_mean for r in out] == [None, 10.0, None]
    assert [r.low for r in out] == [False, False, False]


def test_hot_keys_keep_results_whole(spark):
    """One line re-sent 300 times, one customer and one product on most lines: counts stay exact."""
    import datetime

    base = datetime.datetime(2016, 3, 1)
    rows = [
        {"order_item_id": 1, "order_id": 1, "customer_id": 7, "product_card_id": 9, "order_status": "PENDING",
         "ingest_time": base + datetime.timedelta(minutes=k)}
        for k in range(300)
    ]
    rows[-1]["order_status"] = "COMPLETE"
    rows += [
        {"order_item_id": i, "order_id": i, "customer_id": 7, "product_card_id": 9,
         "delivery_status": "Late delivery" if i % 2 else "Advance shipping"}
        for i in range(2, 202)
    ]
    export = export_frame(spark, rows).repartition(5)
    star = current_star(export)
    assert star.fact.count() == 201
    assert star.dim_order.where("order_id = 1").first().order_status == "COMPLETE"
    assert star.dim_customer.count() == 1 and star.dim_product.count() == 1
    r = reports.delivery_reliability(star.fact).first()
    assert r.status_late_pct == round(100 * 100 / 201, 1)
    loss = reports.loss_concentration(star.fact).first()
    assert (loss.loss_making_products, loss.total_products) == (0, 1)
