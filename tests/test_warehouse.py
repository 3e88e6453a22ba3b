"""Loading the warehouse: lines set aside with their reasons, and tables that change all at once."""

import pytest

from ordergrid.__main__ import main
from ordergrid.plans import jobs
from ordergrid.schema import PII_COLUMNS
from tests.rows import export_frame

BROKEN = {
    11: ({"order_date": "13/45/2016 1:00", "shipping_date": None}, {"order_date", "shipping_date"}),
    12: ({"sales": -0.01, "order_item_discount_rate": 1.0001}, {"negative", "discount_rate"}),
    13: ({"category_name": None, "order_item_quantity": -1}, {"missing", "negative"}),
    14: ({"product_name": "x" * 201}, {"too_long"}),
    15: ({"sales": 1e10}, {"too_large"}),
    16: ({"product_status": 40_000, "department_id": None}, {"too_large", "missing"}),
}
FINE = {
    1: {"sales": -0.004, "order_item_discount_rate": 1.00004},
    2: {"sales": None, "order_item_quantity": None, "order_status": None, "customer_city": None, "product_price": None},
    3: {"category_name": "Tea"},
    4: {"product_name": "x" * 200, "customer_zipcode": None},
}


def _delivery(spark, tmp_path, rows):
    export_frame(spark, rows).write.parquet(str(tmp_path / "order_export.parquet"))
    return str(tmp_path)


def test_every_broken_rule_is_named_and_all_other_lines_are_loaded(spark, tmp_path):
    rows = [{"order_item_id": i, **row} for i, row in FINE.items()] + [{"order_item_id": i, **row} for i, (row, _) in BROKEN.items()]
    # the newest version of line 5 is broken, though an older one is not
    old = export_frame(spark, [{"order_item_id": 5}]).first().ingest_time
    rows += [{"order_item_id": 5}, {"order_item_id": 5, "ingest_time": old.replace(year=2017), "order_date": "TBD"}]
    found = jobs.warehouse_load_with_quarantine(spark, _delivery(spark, tmp_path, rows), database="wh_rules").collect()
    expected = {i: rules for i, (_, rules) in BROKEN.items()} | {5: {"order_date"}}
    assert {(r.order_item_id, r.rule) for r in found} == {(i, rule) for i, rules in expected.items() for rule in rules}
    assert {r.order_item_id for r in spark.table("wh_rules.fact_order_items").collect()} == set(FINE)
    assert [r.category_name for r in spark.table("wh_rules.dim_category").collect()] == ["Tea "]
    kept = spark.table("wh_rules.quarantined_lines")
    assert kept.count() == len(expected) and not set(kept.columns) & set(PII_COLUMNS)


def test_the_command_line_reports_a_failed_gate(spark, tmp_path):
    data = _delivery(spark, tmp_path, [{"order_item_id": 1}, {"order_item_id": 2, "sales": -5.0}])
    assert main(["star_quality_gate", data]) == 1 and main(["control_totals", data]) == 0
