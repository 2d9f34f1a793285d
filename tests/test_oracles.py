"""Library jobs against the reference SQL, run in DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from gmvlake.plans import jobs
from gmvlake.plans import reference_sql as ref

TABLES = ["purchase_events", "product_item_events", "extra_info_events", "purchase_history",
          "purchase", "product_item"]

CASES = {
    "backfill_history": (jobs.backfill_history, ref.BACKFILL_SELECT_SQL),
    "top_producers_2021": (jobs.top_producers_2021, ref.TOP_PRODUCERS_2021_SQL),
    "top2_products_per_producer": (jobs.top2_products_per_producer, ref.TOP2_PRODUCTS_PER_PRODUCER_SQL),
    "producer_revenue": (jobs.producer_revenue, ref.PRODUCER_REVENUE_SQL),
    "producer_revenue_by_year": (jobs.producer_revenue_by_year, ref.PRODUCER_REVENUE_BY_YEAR_SQL),
    "latest_item_state": (jobs.latest_item_state, ref.LATEST_ITEM_STATE_SQL),
    "purchase_state_full": (jobs.purchase_state_full, ref.PURCHASE_STATE_FULL_SQL),
    "snapshot_as_of": (jobs.snapshot_as_of, ref.SNAPSHOT_AS_OF_SQL),
    "daily_approved_gmv": (jobs.daily_approved_gmv, ref.DAILY_APPROVED_GMV_SQL),
    "monthly_close_series": (jobs.monthly_close_series, ref.MONTHLY_CLOSE_SERIES_SQL),
    "gmv_change_causes": (jobs.gmv_change_causes, ref.GMV_CHANGE_CAUSES_SQL),
    "changed_purchases": (jobs.changed_purchases, ref.CHANGED_PURCHASES_SQL),
    "new_purchases": (jobs.new_purchases, ref.NEW_PURCHASES_SQL),
    "purchase_row_hash": (jobs.purchase_row_hash, ref.PURCHASE_ROW_HASH_SQL),
    "history_integrity_check": (jobs.history_integrity_check, ref.HISTORY_INTEGRITY_CHECK_SQL),
    "duplicate_event_audit": (jobs.duplicate_event_audit, ref.DUPLICATE_EVENT_AUDIT_SQL),
    "event_quarantine": (jobs.event_quarantine, ref.EVENT_QUARANTINE_SQL),
    "monthly_snapshot_totals_v1": (jobs.monthly_snapshot_totals_v1, ref.MONTHLY_SNAPSHOT_TOTALS_V1_SQL),
    "history_close_or_insert_v1": (jobs.history_close_or_insert_v1, ref.HISTORY_CLOSE_OR_INSERT_V1_SQL),
    "subsidiary_variants": (jobs.subsidiary_variants, ref.SUBSIDIARY_VARIANTS_SQL),
}


def _duck(sql, folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return float(v)
    return v


def _sorted(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = _sorted(tuple(r) for r in job(spark, sf001).collect())
    want = _sorted(_duck(sql, sf001))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
