"""The reference's 13-event sample and the results derived for it by hand."""

import datetime as dt

from pyspark.sql import functions as F

from gmvlake.operators.history import backfill, build_versions
from gmvlake.operators.reports import closes_as_of
from gmvlake.operators.state import snapshot_as_of
from tests.helpers import empty_history, sample_logs

D = dt.date.fromisoformat

EXPECTED_HISTORY = [
    ("55", "2023-01-20", "2023-01-23", "2023-01-20", "15947", None, 500.0),
    ("55", "2023-01-23", "2023-01-24", "2023-01-20", "15947", "nacional", 500.0),
    ("55", "2023-01-24", "2023-02-05", "2023-01-20", "15947", "nacional", 600.0),
    ("55", "2023-02-05", "2023-03-12", "2023-02-05", "160001", "nacional", 600.0),
    ("55", "2023-03-12", "2023-07-12", "2023-02-05", "160001", "internacional", 600.0),
    ("55", "2023-07-12", None, "2023-02-05", "160001", "internacional", 550.0),
    ("56", "2023-01-25", "2023-01-26", "2023-01-25", None, "internacional", 288000.0),
    ("56", "2023-01-26", None, "2023-01-26", "36798", "internacional", 288000.0),
    ("69", "2023-02-26", "2023-02-28", "2023-02-26", "160001", None, 4000.0),
    ("69", "2023-02-28", None, "2023-02-26", "160001", "nacional", 4000.0),
]


def test_history_golden(spark):
    hist = backfill(empty_history(spark), *sample_logs(spark))
    got = sorted((r.purchase_id, r.valid_from.isoformat(), r.valid_to.isoformat() if r.valid_to else None,
                  r.transaction_date.isoformat(), r.buyer_id, r.subsidiary, r.item_gmv)
                 for r in hist.collect())
    assert got == EXPECTED_HISTORY
    assert all(r.is_current == (r.valid_to is None) for r in hist.collect())


def test_history_without_stored_seed_is_the_same(spark):
    a = backfill(None, *sample_logs(spark))
    b = backfill(empty_history(spark), *sample_logs(spark))
    assert sorted(a.collect()) == sorted(b.collect())


def test_snapshot_golden(spark):
    p, i, e = sample_logs(spark)
    expected = {
        "2023-01-20": {"55": (None, 500.0)},
        "2023-01-23": {"55": ("nacional", 500.0)},
        "2023-01-25": {"55": ("nacional", 600.0)},
        "2023-01-26": {"55": ("nacional", 600.0), "56": ("internacional", 288000.0)},
        "2023-02-26": {"55": ("nacional", 600.0), "56": ("internacional", 288000.0), "69": (None, 4000.0)},
        "2023-02-28": {"55": ("nacional", 600.0), "56": ("internacional", 288000.0), "69": ("nacional", 4000.0)},
        "2023-07-12": {"55": ("internacional", 550.0), "56": ("internacional", 288000.0),
                       "69": ("nacional", 4000.0)},
    }
    for day, want in expected.items():
        rows = snapshot_as_of(p, i, e, day).collect()
        assert {r.purchase_id: (r.subsidiary, r.item_gmv) for r in rows} == want, day
        assert {r.transaction_date for r in rows} == {D(day)}


def test_monthly_close_golden(spark):
    versions = build_versions(None, *sample_logs(spark))
    days = [D("2023-01-23"), D("2023-02-26"), D("2023-02-28"), D("2023-07-12")]
    got = {(r.as_of_date.isoformat(), r.reference_month.isoformat(), r.subsidiary): r.monthly_gmv
           for r in closes_as_of(versions, days).collect()}
    assert got == {
        ("2023-01-23", "2023-01-01", "nacional"): 500.0,
        ("2023-02-26", "2023-01-01", "internacional"): 288000.0,
        ("2023-02-26", "2023-02-01", "nacional"): 600.0,
        ("2023-02-26", "2023-02-01", None): 4000.0,
        ("2023-02-28", "2023-01-01", "internacional"): 288000.0,
        ("2023-02-28", "2023-02-01", "nacional"): 4600.0,
        ("2023-07-12", "2023-01-01", "internacional"): 288000.0,
        ("2023-07-12", "2023-02-01", "internacional"): 550.0,
        ("2023-07-12", "2023-02-01", "nacional"): 4000.0,
    }


def test_history_invariants(spark):
    hist = backfill(None, *sample_logs(spark))
    per_key = hist.groupBy("purchase_id").agg(F.sum(F.col("is_current").cast("int")).alias("n"))
    assert {r.n for r in per_key.collect()} == {1}
