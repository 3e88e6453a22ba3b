"""What large jobs move between tasks: narrow rows, and orders summed up before their rows are repeated."""

import contextlib
import io
import re

from ordergrid.operators.star import current_star
from ordergrid.plans import arrivals, diagnostics, drilldown, root_causes
from tests.rows import export_frame


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


# made up: order 1 has lines of two months and two products, order 2 repeats one of them
LINES = [
    {"order_id": 1, "order_date": "1/31/2016 22:56", "product_card_id": 7}, {"order_id": 1, "order_date": "2/1/2016 01:00", "product_card_id": 8},
    {"order_id": 1, "order_date": "1/30/2016 22:56", "product_card_id": 7}, {"order_id": 2, "order_date": "1/31/2016 22:56", "product_card_id": 7},
]


def test_levels_are_built_from_sums_not_from_repeated_lines(spark):
    buckets = spark.createDataFrame([("COMPLETE", "Settled")], "order_status string, pipeline_bucket string")
    found = drilldown.measure_drilldown(current_star(export_frame(spark, LINES)), buckets)
    assert not re.search(r"keys=\[order_id[^\]]*date_level", _plan(found))
    orders = {(r.date_level, r.product_level, r.month, r.product_card_id): r.orders for r in found.collect()}
    assert orders["all", "all", None, None] == 2 and orders["year", "product", None, 7] == 2 and orders["all", "product", None, 8] == 1
    assert orders["month", "all", 1, None] == 2 and orders["month", "department", 2, None] == 1 and orders["month", "product", 1, 7] == 2


def test_orders_enter_the_mix_without_repeating_their_lines(spark):
    found = root_causes.monthly_mix_drift(current_star(export_frame(spark, LINES)))
    assert not re.search(r"keys=\[order_id[^\]]*attribute", _plan(found))
    assert {r.attribute: (r.orders, r.value_count) for r in found.collect()}["product_card_id"] == (2, 2)


def test_repeats_are_found_without_moving_whole_rows(spark):
    # made up: the second row copies the first; the others differ from it in where NULL stands
    line = {"order_item_id": 1, "order_city": "A", "order_state": None}
    found = arrivals.exact_repeat_report(export_frame(spark, [line, line, line | {"order_city": None, "order_state": "A"}, line | {"order_state": "A"}]))
    assert not re.search(r"hashpartitioning\([^)]*customer_email", _plan(found))
    assert [(r.rows, r.exact_repeats) for r in found.collect()] == [(4, 1)]


def test_columns_are_profiled_without_moving_their_texts(spark):
    # made up: one order with two lines
    lines = [{"order_id": 1, "order_city": "A", "order_state": None}, {"order_id": 1, "order_city": "A", "order_state": ""}]
    found = diagnostics.grain_profile(export_frame(spark, lines))
    assert "min(type" not in _plan(found)
    varying = {r.column_name: r.orders_varying for r in found.collect()}
    assert (varying["order_city"], varying["order_state"], varying["order_zipcode"], varying["order_item_id"]) == (0, 1, 0, 1)
