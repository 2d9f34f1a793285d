"""The daily job applied day by day equals the one-job backfill.

Logs are generated with a fixed seed and include odd rows: NULL attributes,
exact repeats, same-timestamp conflicts, items before purchases, late
landings, time-suffixed landing strings and unusable rows.
"""

import datetime as dt
import math
import random

import pytest

from gmvlake.operators.history import backfill, build_versions, latest_versions
from gmvlake.operators.reports import closes_as_of, monthly_close_rows
from gmvlake.plans.pipeline import rebuild_history_from, run_day, run_range
from gmvlake.plans.storage import LakePaths, read_history, read_history_table, read_monthly, read_snapshot, write_history
from gmvlake.sources.schemas import EXTRA_LOG, ITEM_LOG, LOGS, PURCHASE_LOG
from gmvlake.sources.sinks import write_partitioned
from gmvlake.functions.days import landing_day
from pyspark.sql import functions as F

DAY0 = dt.date(2023, 3, 1)
DAYS = 8


def _landing(rng, event_day):
    lag = rng.choice([0, 0, 0, 0, 1, 2])
    day = event_day + dt.timedelta(days=lag)
    return day.isoformat() + (" 06:00:00" if rng.random() < 0.1 else "")


def generate(seed=7, keys=25):
    rng = random.Random(seed)
    p, i, e = [], [], []
    for k in range(keys):
        pid = f"{1000 + k}"
        start = DAY0 + dt.timedelta(days=rng.randrange(DAYS - 2))
        for n in range(rng.randint(1, 4)):
            d = start + dt.timedelta(days=rng.randrange(3))
            t = dt.datetime.combine(d, dt.time(rng.randrange(24), rng.choice([0, 30])))
            status = rng.choice(["INICIADA", "APROVADA", "CANCELADA", None])
            buyer = rng.choice([f"b{k}", f"b{k}", None])
            p.append((pid, buyer, rng.choice(["p1", "p2"]), None, rng.choice([f"i{k}", None]),
                      t if status == "APROVADA" else None, dt.datetime.combine(start, dt.time(9)), t,
                      status, _landing(rng, d)))
        for n in range(rng.randint(0, 3)):
            d = start + dt.timedelta(days=rng.randrange(-1, 3))
            t = dt.datetime.combine(d, dt.time(rng.randrange(24)))
            i.append((pid, rng.choice(["x", "y", None]), rng.choice([f"i{k}", f"j{k}", None]),
                      rng.choice([1, 2, None]), rng.choice([10.0, 12.5, None]), t, _landing(rng, d)))
        for n in range(rng.randint(0, 2)):
            d = start + dt.timedelta(days=rng.randrange(4))
            t = dt.datetime.combine(d, dt.time(rng.randrange(24)))
            e.append((pid, rng.choice(["nacional", "internacional", " nacional", None]), t, _landing(rng, d)))
    # Exact repeats, a same-timestamp conflict and unusable rows.
    p += p[:3]
    i += i[:2]
    if i:
        c = list(i[0])
        c[4] = 99.0
        i.append(tuple(c))
    p.append((None, "b", "p", None, None, None, None, dt.datetime(2023, 3, 2), "APROVADA", "2023-03-02"))
    p.append(("2000", "b", "p", None, None, None, None, None, "APROVADA", "2023-03-02"))
    e.append(("2001", "nacional", dt.datetime(2023, 3, 2), "junk-day"))
    return p, i, e


@pytest.fixture(scope="module")
def logs(spark):
    p, i, e = generate()
    return (spark.createDataFrame(p, PURCHASE_LOG), spark.createDataFrame(i, ITEM_LOG),
            spark.createDataFrame(e, EXTRA_LOG))


def _land(spark, logs, root):
    for (log, (table, _)), df in zip(LOGS.items(), logs):
        day = landing_day("transaction_date")
        staged = (df.where(day.isNotNull()).withColumn("year", F.date_format(day, "yyyy"))
                  .withColumn("month", F.date_format(day, "MM")).withColumn("day", F.date_format(day, "dd")))
        write_partitioned(staged, f"{root}/{table}", ["year", "month", "day"])


def _rows(df):
    cols = ["purchase_id", "valid_from", "valid_to", "is_current", "transaction_date", "buyer_id",
            "producer_id", "prod_item_id", "product_id", "subsidiary", "purchase_status", "release_date",
            "order_date", "item_quantity", "unit_price", "item_gmv", "hash_diff"]
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def _plain(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_day_by_day_equals_backfill(spark, logs, tmp_path):
    paths = LakePaths.under(str(tmp_path / "landing"), str(tmp_path / "lake"))
    _land(spark, logs, paths.landing)
    first = DAY0 - dt.timedelta(days=1)
    last = DAY0 + dt.timedelta(days=DAYS + 3)
    got = run_range(spark, paths, first, last)
    want = backfill(None, *logs)
    assert _rows(got) == _rows(want)
    # Rerunning the last day changes nothing.
    def tables():
        return (_rows(read_history(spark, paths)), _plain(read_snapshot(spark, paths)),
                _plain(read_monthly(spark, paths).drop("created_at")))
    before = tables()
    run_day(spark, paths, last)
    after = tables()
    assert before == after
    # Every stored close (the first computed in full, later ones from the
    # previous close plus the day's changes) equals the close computed from
    # the one-job history.
    stored = {(r.as_of_date, r.reference_month, r.subsidiary): r.monthly_gmv
              for r in read_monthly(spark, paths).collect()}
    days = sorted({k[0] for k in stored})
    expected = {(r.as_of_date, r.reference_month, r.subsidiary): r.monthly_gmv
                for r in closes_as_of(build_versions(None, *logs), days).collect()}
    assert stored.keys() == expected.keys()
    assert all(math.isclose(stored[k], expected[k], rel_tol=1e-9, abs_tol=1e-6) for k in stored)
    # One monthly close per processed day with any purchase known; an older day is refused.
    known_from = read_history(spark, paths).agg(F.min("valid_from")).first()[0]
    closes = read_monthly(spark, paths).select("as_of_date").distinct().count()
    assert closes == (last - max(first, known_from)).days + 1
    with pytest.raises(ValueError):
        run_day(spark, paths, DAY0)


@pytest.mark.parametrize("start", [DAY0, DAY0 + dt.timedelta(days=3), DAY0 + dt.timedelta(days=20)])
def test_rebuild_from_any_day_equals_backfill(spark, logs, tmp_path, start):
    paths = LakePaths.under("", str(tmp_path / "lake"))
    # Stored history computed before part of the item and subsidiary events arrived.
    stale = backfill(None, logs[0], logs[1].limit(3), logs[2].where(F.lit(False)))
    write_history(stale, paths)
    got = rebuild_history_from(spark, paths, start, *logs) if start <= DAY0 else None
    if got is None:
        # Versions before a later start must already be right: rebuild from the first day first.
        rebuild_history_from(spark, paths, DAY0 - dt.timedelta(days=1), *logs)
        got = rebuild_history_from(spark, paths, start, *logs)
    assert _rows(got) == _rows(backfill(None, *logs))


def test_close_after_a_rebuild_is_recomputed(spark, logs, tmp_path):
    paths = LakePaths.under(str(tmp_path / "landing"), str(tmp_path / "lake"))
    _land(spark, logs, paths.landing)
    first, stop = DAY0 - dt.timedelta(days=1), DAY0 + dt.timedelta(days=4)
    run_range(spark, paths, first, stop)
    # Rebuild the processed days without the subsidiary events: the close
    # stored for ``stop`` no longer agrees with the history.
    p, i, e = logs
    upto = landing_day("transaction_date") <= F.lit(stop)
    rebuild_history_from(spark, paths, first, p.where(upto), i.where(upto), e.where(F.lit(False)))
    last = DAY0 + dt.timedelta(days=DAYS + 3)
    run_range(spark, paths, stop + dt.timedelta(days=1), last)
    stored = {(r.reference_month, r.subsidiary): r.monthly_gmv
              for r in read_monthly(spark, paths).where(F.col("as_of_date") == F.lit(last)).collect()}
    state = latest_versions(read_history_table(spark, paths).where(F.col("valid_from") <= F.lit(last)))
    expected = {(r.reference_month, r.subsidiary): r.monthly_gmv
                for r in monthly_close_rows(state, last).collect()}
    assert stored.keys() == expected.keys()
    assert all(math.isclose(stored[k], expected[k], rel_tol=1e-9, abs_tol=1e-6) for k in stored)
