"""The stored history of orders: restarts, batches in any order, copies, and states of past moments."""

import datetime

from ordergrid.operators.star import current_star
from ordergrid.plans.order_history import add_batches, orders_at
from tests.rows import export_frame


def _landed(batch, status, line=1):
    return {"order_item_id": line, "order_id": 7, "batch_id": batch, "order_status": status, "ingest_time": datetime.datetime(2016, 1, batch)}


#: Made up: one order that goes on hold and comes back.
ROWS = [_landed(1, "PENDING"), _landed(3, "PENDING"), _landed(3, "CLOSED", line=2), _landed(5, "PENDING"), _landed(9, None), _landed(9, None)]
LATE = _landed(2, "ON_HOLD")


def _spans(history):
    return sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.order_status) for r in history.collect())


def test_a_late_batch_corrects_the_stored_spans(spark, tmp_path):
    assert _spans(add_batches(export_frame(spark, ROWS), str(tmp_path))) == [(1, 9, "PENDING"), (9, None, None)]
    found = add_batches(export_frame(spark, [*ROWS, LATE]), str(tmp_path))
    assert _spans(found) == [(1, 2, "PENDING"), (2, 3, "ON_HOLD"), (3, 9, "PENDING"), (9, None, None)]


def test_a_restart_goes_on_after_the_last_commit(spark, sf001, tmp_path):
    export = spark.read.parquet(f"{sf001}/order_export.parquet")
    whole = add_batches(export, str(tmp_path / "whole"))
    add_batches(export, str(tmp_path / "stopped"), batch_ids_per_commit=1, max_commits=1)
    resumed = add_batches(export, str(tmp_path / "stopped"), batch_ids_per_commit=1)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))


def test_reports_can_run_as_of_a_past_moment(spark, tmp_path):
    export = export_frame(spark, [*ROWS, LATE])
    then = orders_at(add_batches(export, str(tmp_path)), datetime.datetime(2016, 1, 2, 12))
    star = current_star(export).replace("dim_order", then)
    assert [r.order_status for r in star.dim_order.collect()] == ["ON_HOLD"]


def test_an_empty_export_has_an_empty_history(spark, tmp_path):
    assert add_batches(export_frame(spark, ROWS).limit(0), str(tmp_path)).isEmpty()
