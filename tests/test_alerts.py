"""Monthly late-order models against models fitted to nothing but the rows known at the time."""

import datetime

import pytest
from pyspark.sql import functions as F

from ordergrid.operators.clean import clean_export
from ordergrid.operators.dedup import current_rows
from ordergrid.plans import alerts, ml
from tests.rows import export_frame


def test_a_month_is_scored_by_what_was_known_when_it_began(spark, sf001):
    export = spark.read.parquet(f"{sf001}/order_export.parquet")
    found = alerts.late_order_alerts(export)
    month = datetime.date(2016, 6, 1)
    known = clean_export(current_rows(export.where(F.col("ingest_time") < F.lit(month))))
    models = ml.LateModels(known.select("order_item_id", *alerts._features(known), F.lit("train").alias("split")))
    weights = {r.feature: r.weight for r in ml.logistic_weights(models, models.fit_logistic()).collect()}
    own = found.where(F.col("order_month") == F.lit(month)).select("order_id", "risk")
    lines = clean_export(current_rows(export))
    scored = ml.score_with(weights, lines.select("order_id", *alerts._features(lines)))
    expected = {r.order_id: r.p for r in scored.groupBy("order_id").agg(F.avg("probability").alias("p")).collect()}
    risks = {r.order_id: r.risk for r in own.collect()}
    assert risks and risks == pytest.approx({o: expected[o] for o in risks}, abs=1e-6)
    assert found.count() == found.select("order_id").distinct().count()


def test_months_without_both_outcomes_have_no_risk(spark):
    first = datetime.datetime(2016, 2, 5)
    rows = [
        {"order_date": "2/1/2016 9:00", "ingest_time": first, "delivery_status": "Late delivery"},
        {"order_date": "3/1/2016 9:00", "ingest_time": datetime.datetime(2016, 3, 5)},
        {"order_date": "4/1/2016 9:00", "ingest_time": datetime.datetime(2016, 4, 5)},
        {"order_date": "TBD", "ingest_time": first, "delivery_status": "Late delivery"},
    ]
    found = {r.order_month.month: (r.risk is None, r.flagged, r.late) for r in alerts.late_order_alerts(export_frame(spark, rows), threshold=0.0).collect()}
    assert found == {2: (True, None, True), 3: (True, None, False), 4: (False, True, False)}
    assert alerts.late_order_alerts(export_frame(spark, rows).limit(0)).isEmpty()
