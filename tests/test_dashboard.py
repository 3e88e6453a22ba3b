"""The sliced dashboard page against the single panels."""

from ordergrid.operators.star import current_star
from ordergrid.plans.dashboard import dashboard_page
from tests.rows import export_frame


def _page(star, **slicers):
    return {(r.panel, r.item, r.measure): r.value for r in dashboard_page(star, **slicers).collect()}


def _same(page, panel, item, row, columns):
    for column in columns:
        assert abs(page[(panel, item, column)] - float(row[column])) <= 1e-9 * max(1, abs(float(row[column]))), (panel, item, column)


def test_slicers_keep_each_line_once_and_null_never_matches(spark):
    rows = [{"category_name": "Gear"}, {"category_name": "Gear "}, {"category_name": None}, {"category_id": 2, "category_name": None}, {"market": None}]
    star = current_star(export_frame(spark, [{"category_id": 1, "sales": 10.0, **r} for r in rows]))
    assert _page(star, categories=["Gear", "Gear "])[("cards", "all", "total_sales")] == 40
    assert _page(star, categories=["Gear"], markets=["USCA"], years=[2016])[("cards", "all", "total_sales")] == 30
    assert _page(star, years=[2015]) == {} == _page(star, markets=["Mars"])
