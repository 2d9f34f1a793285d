"""Delivered versions survive daily runs, rebuilds and streams; days are resumed and refreshed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gmvlake.operators.history import backfill
from gmvlake.plans.pipeline import history_step, monthly_step, rebuild_history_from, resume_range, run_day, run_range, snapshot_step
from gmvlake.plans.storage import LakePaths, read_history, read_monthly, read_snapshot, seed_history
from gmvlake.sources.readers import read_day_batch, read_landed_days
from gmvlake.sources.schemas import EXTRA_LOG, ITEM_LOG, PURCHASE_LOG, STORED_HISTORY
from gmvlake.streaming.state_updates import merge_landed_days
from tests.test_equivalence import DAY0, _land, _plain, _rows

D = [DAY0 + dt.timedelta(days=n) for n in range(6)]


def _purchase(key, day, status):
    at = dt.datetime.combine(day, dt.time(9))
    return (key, "b", "p", None, "i", None, at, at, status, day.isoformat())


@pytest.fixture(scope="module")
def logs(spark):
    """Purchase a changes on days 1 and 4, b on day 2; one item of a lands on day 3."""
    rows = [_purchase("a", D[1], "INICIADA"), _purchase("a", D[4], "APROVADA"), _purchase("b", D[2], "APROVADA")]
    item = [("a", "x", "i", 2, 10.0, dt.datetime.combine(D[3], dt.time(9)), D[3].isoformat())]
    return (spark.createDataFrame(rows, PURCHASE_LOG), spark.createDataFrame(item, ITEM_LOG),
            spark.createDataFrame([], EXTRA_LOG))


@pytest.fixture(scope="module")
def delivered(spark):
    """Versions of a from days 0 and 2, the second amid the events, and c from day 2."""
    def version(key, day, status):
        known = {"purchase_id": key, "valid_from": day, "transaction_date": day, "purchase_status": status,
                 "subsidiary": "nacional", "is_current": True, "hash_diff": "0"}
        return tuple(known.get(f.name) for f in STORED_HISTORY.fields)
    schema = "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in STORED_HISTORY.fields) + ">"
    return spark.createDataFrame([version("a", D[0], "OLD"), version("a", D[2], "LATER"), version("c", D[2], "ONLY")], schema)


def _paths(tmp_path):
    return LakePaths.under(str(tmp_path / "landing"), str(tmp_path / "lake"))


def _tables(spark, paths):
    return (_rows(read_history(spark, paths)), _plain(read_snapshot(spark, paths)),
            _plain(read_monthly(spark, paths).drop("created_at")))


def test_intervals_follow_each_other(logs, delivered):
    got = [(r.valid_from, r.valid_to, r.purchase_status)
           for r in backfill(delivered, *logs).where("purchase_id = 'a'").orderBy("valid_from").collect()]
    assert got == [(D[0], D[1], "OLD"), (D[1], D[2], "INICIADA"), (D[2], D[3], "LATER"), (D[3], D[4], "INICIADA"),
                   (D[4], None, "APROVADA")]


def test_rebuild_from_any_day_keeps_delivered_versions(spark, logs, delivered, tmp_path):
    paths = _paths(tmp_path)
    seed_history(spark, delivered.union(delivered), paths)
    want = _rows(backfill(delivered, *logs))
    for start in (D[0], D[2], D[4], D[1]):
        assert _rows(rebuild_history_from(spark, paths, start, *logs)) == want


def test_landed_days_amid_delivered_versions_equal_the_backfill(spark, logs, delivered, tmp_path):
    paths = _paths(tmp_path)
    _land(spark, logs, paths.landing)
    seed_history(spark, delivered, paths)
    for days in (D[3:], D[:3]):
        merge_landed_days(spark, paths, days)
    assert _rows(read_history(spark, paths)) == _rows(backfill(delivered, *logs))


def test_first_run_on_a_delivered_day_keeps_its_versions(spark, logs, delivered, tmp_path):
    paths = _paths(tmp_path)
    _land(spark, logs, paths.landing)
    seed_history(spark, delivered, paths)
    run_day(spark, paths, D[2])
    assert {(r.purchase_id, r.valid_from) for r in read_history(spark, paths).collect()} == {
        ("a", D[0]), ("a", D[2]), ("b", D[2]), ("c", D[2])}
    assert {r.purchase_id for r in read_snapshot(spark, paths).collect()} == {"a", "b", "c"}
    with pytest.raises(ValueError):
        run_day(spark, paths, D[1])


def test_a_day_without_versions_refuses_no_earlier_day(spark, logs, tmp_path):
    paths = _paths(tmp_path)
    _land(spark, logs, paths.landing)
    run_day(spark, paths, D[0])
    run_day(spark, paths, D[0] - dt.timedelta(days=1))


@pytest.mark.parametrize("steps", [[history_step], [history_step, snapshot_step], [history_step, snapshot_step, monthly_step]])
def test_resuming_after_any_write_gives_the_uninterrupted_tables(spark, logs, tmp_path, steps):
    whole, stopped = _paths(tmp_path / "whole"), _paths(tmp_path / "stopped")
    for paths in (whole, stopped):
        _land(spark, logs, paths.landing)
    run_range(spark, whole, D[1], D[4])
    run_day(spark, stopped, D[1])
    for step in steps:
        step(spark, stopped, D[2])
    resume_range(spark, stopped, D[1], D[4])
    assert _tables(spark, stopped) == _tables(spark, whole)


def test_resuming_after_a_rebuild_refreshes_snapshots_and_closes(spark, logs, tmp_path):
    paths = _paths(tmp_path)
    _land(spark, logs, paths.landing)
    run_range(spark, paths, D[1], D[4])
    rebuild_history_from(spark, paths, D[0], *[log.where(F.lit(False)) for log in logs])
    resume_range(spark, paths, D[1], D[4])
    assert _tables(spark, paths) == ([], [], [])


def test_one_day_with_other_types_leaves_the_others_readable(spark, logs, tmp_path):
    paths = _paths(tmp_path)
    _land(spark, logs, paths.landing)
    folder = f"{paths.landing}/product_item_events/year={D[5]:%Y}/month={D[5]:%m}/day={D[5]:%d}"
    logs[1].withColumn("item_quantity", F.lit("3")).withColumn("transaction_date", F.lit(D[5].isoformat())).write.parquet(folder)
    assert sorted(r.item_quantity for r in read_landed_days(spark, paths.landing, "item", D).collect()) == [2, 3]


def test_a_day_folder_with_only_a_marker_is_empty(spark, tmp_path):
    folder = tmp_path / "purchase_events" / f"year={D[0]:%Y}" / f"month={D[0]:%m}" / f"day={D[0]:%d}"
    folder.mkdir(parents=True)
    (folder / "_SUCCESS").touch()
    assert read_day_batch(spark, str(tmp_path), "purchase", D[0]).isEmpty()
    assert read_landed_days(spark, str(tmp_path), "purchase", D).isEmpty()
