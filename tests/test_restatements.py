"""Laws of reports on past month ends, on rows made up for the tests."""

import datetime

from ordergrid.plans.restatements import monthly_report_restatement, open_value_aging
from tests.rows import export_frame


def _landed(month, day=5, **row):
    return {"order_date": "1/10/2016 9:00", "order_status": "PENDING", "ingest_time": datetime.datetime(2016, month, day), **row}


ROWS = [
    _landed(1, order_item_id=1, order_id=7, sales=10.0),
    _landed(1, day=9, order_item_id=1, order_id=7, sales=12.345),
    _landed(2, order_item_id=2, order_id=7, sales=None),
    _landed(4, order_item_id=1, order_id=7, sales=20.0, order_status="COMPLETE"),
    _landed(4, order_item_id=3, order_id=8, order_date="TBD"),
]


def _buckets(spark):
    return spark.createDataFrame([("PENDING", "Stuck in pipeline"), ("COMPLETE", "Settled")], "order_status string, pipeline_bucket string")


def test_each_age_knows_only_what_had_landed(spark):
    found = {r.age_months: (r.lines, float(r.sales)) for r in monthly_report_restatement(export_frame(spark, ROWS)).collect()}
    assert found == {0: (1, 12.35), 1: (2, 12.35), 2: (2, 12.35)}


def test_an_order_counts_once_in_a_band_and_moves_on_with_age(spark):
    found = {(str(r.snapshot_date), r.age_band): (r.orders, r.open_value and float(r.open_value)) for r in open_value_aging(export_frame(spark, ROWS), _buckets(spark)).collect()}
    assert found == {
        ("2016-02-01", "0-30"): (1, 12.35), ("2016-03-01", "31-60"): (1, 12.35), ("2016-04-01", "61-90"): (1, 12.35),
        ("2016-05-01", "over 90"): (1, None), ("2016-05-01", None): (1, 100.0),
    }


def test_later_rows_and_copies_never_change_earlier_snapshots(spark, odd):
    export, buckets = spark.read.parquet(f"{odd}/order_export.parquet"), spark.read.parquet(f"{odd}/status_buckets.parquet")
    cut = "timestamp_ntz'2016-09-01 00:00:00'"
    early = open_value_aging(export.where(f"ingest_time < {cut}"), buckets).collect()
    full = open_value_aging(export.union(export), buckets).where("snapshot_date <= date'2016-09-01'").collect()
    assert early and sorted(early, key=str) == sorted(full, key=str)


def test_an_empty_export_has_no_reports(spark):
    empty = export_frame(spark, [{}]).limit(0)
    assert monthly_report_restatement(empty).isEmpty() and open_value_aging(empty, _buckets(spark)).isEmpty()
