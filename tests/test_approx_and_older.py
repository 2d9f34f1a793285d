"""Queries without exact SQL: approximate aggregates against brute force,
and the older job against results derived by hand."""

import datetime as dt
import math

import duckdb

from gmvlake.operators.reports import current_versions
from gmvlake.plans import jobs, lake
from gmvlake.plans.v1 import v1_range_run
from tests.helpers import sample_logs


def test_distinct_buyers_within_bounds(spark, sf01):
    got = {(r.producer_id, r.month): r.buyers for r in jobs.approx_distinct_buyers(spark, sf01).collect()}
    exact = duckdb.connect().execute(f"""
        SELECT producer_id, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT buyer_id)
        FROM '{sf01}/purchase_events.parquet'
        WHERE producer_id IS NOT NULL AND buyer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for producer, month, n in exact:
        est = got[(producer, month)]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n)


def test_price_quantiles_within_rank_bounds(spark, sf01):
    cur = (current_versions(lake.history(spark, sf01)).where("unit_price IS NOT NULL")
           .select("subsidiary", "unit_price").collect())
    groups = {}
    for r in cur:
        groups.setdefault(r.subsidiary, []).append(r.unit_price)
    got = {r.subsidiary: (r.p50, r.p90) for r in jobs.approx_price_quantiles(spark, sf01).collect()}
    assert set(got) == set(groups)
    for sub, values in groups.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9), got[sub]):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_frequent_products_bounds(spark, sf01):
    got = {r.product_id: r.events for r in jobs.approx_top_products(spark, sf01).collect()}
    counts = dict(duckdb.connect().execute(f"""
        SELECT product_id, count(*) FROM '{sf01}/product_item_events.parquet'
        WHERE product_id IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total and counts[p] - 0.001 * total <= e <= counts[p] for p, e in got.items())


def test_older_job_closes_without_successor(spark, tmp_path):
    hist = v1_range_run(spark, *sample_logs(spark), str(tmp_path), "2023-01-20", "2023-01-26").collect()
    got = sorted((r.purchase_id, r.valid_from, r.valid_to, r.is_current, r.subsidiary, r.unit_price) for r in hist)
    d = dt.date.fromisoformat
    assert got == [
        # Closed when its subsidiary arrived; its successor appears only on the next day's run.
        ("55", d("2023-01-20"), d("2023-01-23"), False, None, 50.0),
        ("55", d("2023-01-24"), None, True, "nacional", 60.0),
        # Item and subsidiary landed on the 25th, but the purchase only on the 26th.
        ("56", d("2023-01-26"), None, True, "internacional", 2400.0),
    ]
