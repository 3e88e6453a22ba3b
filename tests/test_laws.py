"""Laws that tie jobs together: partition independence, agreeing views, additive slices, lean plans."""

import pytest

from ordergrid.operators.star import current_star
from ordergrid.plans import diagnostics, jobs, measures
from tests.rows import export_frame


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_category_with_several_names_counts_its_lines_once(spark):
    late = {"delivery_status": "Late delivery"}
    star = current_star(export_frame(spark, [{"category_name": "Tea"} | late, {"category_name": "Tea "}, {"category_id": 2, "category_name": "Maps"}]))
    both = {"category_name": ["Tea", "Tea "]}
    assert measures.evaluate(star, ["total_order_lines"], filters=both).first()[0] == 2
    assert [r.lines for r in measures.geography_panel(star, both).where("level = 'market'").collect()] == [2]
    spread = diagnostics.uniformity_spread(star).where("dimension = 'market' and kind = 'value'").first()
    panel = measures.geography_panel(star).where("level = 'market'").first()
    assert spread.late_rate == panel.late_rate == pytest.approx(1 / 3)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["delivery_reliability", "lateness_by_mode", "discount_erosion", "profitability_summary", "kpi_cards", "delay_distribution"],
)
def test_fact_only_reports_join_nothing(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "Join" not in plan


@pytest.mark.parametrize("name", ["monthly_late_change", "measure_slices", "wide_order_lines", "late_feature_table", "payment_fraud"])
def test_no_python_in_the_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_latest_row_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.delivery_reliability(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
