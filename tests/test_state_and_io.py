"""Restarts of the batch merge and the streams, file round trips, the warehouse load and approximations."""

import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from ordergrid.plans import jobs


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_null_profile_matches_pandas(spark, odd):
    pdf = pd.read_parquet(Path(odd) / "order_export.parquet")
    got = {r.column_name: (r.null_rows, r.dead) for r in jobs.null_profile(spark, odd).collect()}
    want = {c: (int(pdf[c].isna().sum()), bool(pdf[c].isna().mean() >= 0.5)) for c in pdf.columns}
    assert got == want


def test_grain_profile_matches_pandas(spark, odd):
    con = duckdb.connect()
    pdf = con.sql(
        f"SELECT * FROM '{Path(odd) / 'order_export.parquet'}' "
        "QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_time DESC) = 1"
    ).df()
    got = {r.column_name: r.orders_varying for r in jobs.grain_profile(spark, odd).collect()}
    skip = {"order_id", "customer_email", "customer_fname", "customer_lname", "customer_password", "customer_street"}
    for c in pdf.columns:
        if c in skip:
            continue
        varying = pdf.groupby("order_id")[c].nunique(dropna=False)
        assert got[c] == int((varying > 1).sum()), c


def test_approximations_hold_their_bounds(spark, sf01):
    con = duckdb.connect()
    path = Path(sf01) / "order_export.parquet"
    cur = f"(SELECT * FROM '{path}' QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_time DESC) = 1)"
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in con.sql(
            f"SELECT market, year(try_strptime(order_date, '%m/%d/%Y %H:%M')), count(DISTINCT customer_id), count(DISTINCT order_id) FROM {cur} GROUP BY 1, 2"
        ).fetchall()
    }
    for r in jobs.approx_customers_by_market(spark, sf01).collect():
        c, o = exact[(r.market, r.year)]
        assert abs(r.customers - c) <= 0.05 * c and abs(r.orders - o) <= 0.05 * o
    counts = dict(con.sql(f"SELECT product_card_id, count(*) FROM {cur} GROUP BY 1").fetchall())
    total = sum(counts.values())
    top = jobs.approx_top_products(spark, sf01).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert counts[r.product_card_id] <= r.lines_estimate <= counts[r.product_card_id] + 0.01 * total
    heavy = {p for p, n in counts.items() if n > 0.05 * total}
    assert heavy <= {r.product_card_id for r in top}
    delays = con.sql(
        f"SELECT shipping_mode, market, days_for_shipping_real - days_for_shipment_scheduled AS d FROM {cur} WHERE d IS NOT NULL"
    ).df()
    for r in jobs.approx_delay_quantiles_by_mode(spark, sf01).collect():
        group = delays[(delays.shipping_mode == r.shipping_mode) & (delays.market == r.market)].d
        assert r.lines == len(group)
        for q, v in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            below, at_most = (group < v).sum(), (group <= v).sum()
            target = q * len(group)
            assert below - 0.01 * len(group) <= target <= at_most + 0.01 * len(group)
