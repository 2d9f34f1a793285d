"""Tables that daily runs keep: current state, rollback, compaction. All events are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gmvlake.operators.history import backfill, latest_versions
from gmvlake.operators.reports import closes_as_of, monthly_gmv_current, status_transitions
from gmvlake.plans import compaction, current_state
from gmvlake.plans.compaction import compact_history, compaction_report, one_task_per_file
from gmvlake.plans.current_state import deciding_rows, read_current_state, usable_copy
from gmvlake.plans.pipeline import rebuild_history_from, resume_range, run_day, run_range
from gmvlake.plans.rollback import rollback_to_day
from gmvlake.plans.storage import STORED_VERSIONS, LakePaths, read_history, read_history_table, read_monthly, read_snapshot, seed_history
from gmvlake.sources.landing import land_log, landed_rows
from gmvlake.sources.schemas import EXTRA_LOG, ITEM_LOG, PURCHASE_LOG, STORED_HISTORY
from tests.test_equivalence import DAY0, _land, _plain, _rows, generate


def day(n):
    return DAY0 + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Landed logs of some days, and a delivered history of some of their purchases."""
    root = tmp_path_factory.mktemp("stored")
    logs = tuple(spark.createDataFrame(rows, schema) for rows, schema in zip(generate(11), (PURCHASE_LOG, ITEM_LOG, EXTRA_LOG)))
    _land(spark, logs, str(root / "landing"))
    version = lambda purchase, start, end, status: (purchase, start, None, None, None, None, None, None, status, None, None, 2, 5.0, 10.0, "h", start, end, end is None, dt.datetime(2022, 1, 1))
    names = ["purchase_id", "transaction_date", "processing_date", "buyer_id", "producer_id", "prod_item_id", "product_id", "subsidiary", "purchase_status", "release_date",
             "order_date", "item_quantity", "unit_price", "item_gmv", "hash_diff", "valid_from", "valid_to", "is_current", "created_at"]
    rows = [version("old", day(-50), day(-40), "INICIADA"), version("old", day(-40), None, "APROVADA"), version("gone", day(-60), day(-55), "CANCELADA"),
            *[version(str(1000 + k), day(-k % 3 - 2), None, "INICIADA") for k in range(6)], version("1007", day(0), None, "APROVADA")]
    stored = spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in STORED_HISTORY.fields) for r in rows], STORED_HISTORY)

    def fresh(name):
        paths = LakePaths.under(str(root / "landing"), str(root / name))
        seed_history(spark, stored, paths)
        return paths
    return fresh, logs, stored


def test_one_order_of_versions_on_a_day(spark):
    row = lambda status, amount, valid_to: ("p", day(0), valid_to, valid_to is None, day(0), status, "nacional", amount)
    history = spark.createDataFrame([row("REEMBOLSADA", 20.0, None), row("APROVADA", 999.0, day(0))],
                                    "purchase_id string, valid_from date, valid_to date, is_current boolean, transaction_date date, purchase_status string, subsidiary string, item_gmv double")
    assert latest_versions(history).first().item_gmv == 20.0
    assert monthly_gmv_current(history).first().monthly_gmv == 20.0
    assert closes_as_of(history.withColumn("_next_from", F.col("valid_to")), [day(0)]).first().monthly_gmv == 20.0
    assert [(r.from_status, r.to_status) for r in status_transitions(history).collect()] == [("APROVADA", "REEMBOLSADA")]


def latest_of(spark, paths):
    return _rows(latest_versions(read_history(spark, paths)))


def test_current_state_equals_the_whole_history(spark, lake, monkeypatch):
    fresh, _, _ = lake
    whole = fresh("whole")
    run_range(spark, LakePaths(*[getattr(whole, n) for n in ("landing", "history", "snapshot", "monthly", "progress")]), day(0), day(3))
    expected = _rows(read_history(spark, whole))
    monkeypatch.setattr(current_state, "FOLD_DAYS", 2)
    kept = fresh("kept")
    for n in (0, 1, 2, 3, 3):  # one day runs twice
        run_day(spark, kept, day(n))
    assert _rows(read_history(spark, kept)) == expected
    assert _rows(read_current_state(spark, kept)) == latest_of(spark, whole)
    copy = usable_copy(spark, kept, day(3))
    assert copy is not None and copy >= day(1)
    plan = deciding_rows(spark, kept, day(3))._jdf.queryExecution().executedPlan().toString()
    assert f" > {copy})" in plan.split("PartitionFilters")[-1]  # earlier days are not read


def test_a_rebuild_makes_later_copies_unusable(spark, lake, monkeypatch):
    fresh, logs, stored = lake
    monkeypatch.setattr(current_state, "FOLD_DAYS", 1)
    paths = fresh("rebuilt")
    run_range(spark, paths, day(0), day(2))
    p, i, e = logs
    rebuild_history_from(spark, paths, day(1), p, i, e.where(F.lit(False)))
    assert usable_copy(spark, paths, day(9)) < day(1)
    assert _rows(read_current_state(spark, paths)) == latest_of(spark, paths)


def tables(spark, paths):
    return (_rows(read_history(spark, paths)), _plain(read_snapshot(spark, paths)), _plain(read_monthly(spark, paths).drop("created_at")))


def test_rollback_undoes_later_days_and_they_can_run_again(spark, lake, monkeypatch):
    fresh, logs, stored = lake
    monkeypatch.setattr(current_state, "FOLD_DAYS", 1)
    paths = fresh("rolled-back")
    run_range(spark, paths, day(0), day(3))
    before = tables(spark, paths)
    for _ in range(2):
        rolled = rollback_to_day(spark, paths, day(1))
        assert _rows(rolled) == _rows(backfill(stored, *logs, end=day(1)))
        assert {r[0] for r in read_monthly(spark, paths).select("as_of_date").distinct().collect()} <= {day(0), day(1)}
        assert read_snapshot(spark, paths).where(F.col("transaction_date") > F.lit(day(1))).isEmpty()
        assert _rows(read_current_state(spark, paths)) == latest_of(spark, paths)
    resume_range(spark, paths, day(0), day(3))
    assert tables(spark, paths) == before


def versions(spark, paths):
    return _plain(read_history_table(spark, paths).select(STORED_VERSIONS.fieldNames()))


def test_compaction_keeps_all_rows_and_daily_runs_go_on(spark, lake, tmp_path, monkeypatch):
    fresh, logs, stored = lake
    paths = fresh("many-files")
    run_range(spark, paths, day(0), day(1))
    compacted = compact_history(spark, paths, str(tmp_path / "first"))
    assert versions(spark, compacted) == versions(spark, paths)
    for r in compaction_report(spark, paths, compacted).collect():
        assert r.files_before >= r.days and r.files_after == 1
    again = compact_history(spark, compacted, str(tmp_path / "second"))
    assert versions(spark, again) == versions(spark, paths)
    assert all(r.files_before == r.files_after == 1 for r in compaction_report(spark, compacted, again).collect())
    run_day(spark, again, day(2))
    assert _rows(read_history(spark, again)) == _rows(backfill(stored, *logs, end=day(2)))
    for change in (rollback_to_day, run_day):
        with pytest.raises(ValueError, match="compacted"):
            change(spark, again, day(0))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join files this small
    try:
        small = compact_history(spark, paths, str(tmp_path / "small-files"), target_bytes=5_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r.files_after for r in compaction_report(spark, paths, small).collect()) > 1
    prints = iter([(2, 5), (1, 5)])
    monkeypatch.setattr(compaction, "_fingerprint", lambda rows: next(prints))  # as if a row had been lost
    with pytest.raises(RuntimeError, match="other rows"):
        compact_history(spark, paths, str(tmp_path / "broken"))


def test_landing_accounts_for_every_row(spark, tmp_path):
    root, schema = str(tmp_path), "purchase_id string, note string, transaction_date string"
    rows = [("a", " x ", "2024-01-02"), ("a", " x ", "2024-01-02"), ("A", None, "2024-01-02 05:00:00"), (None, "", "2024-01-03"), ("b", "y", "2024-02-30"), ("c", "z", None)]
    log = spark.createDataFrame(rows, schema)
    tables = {"events": log.schema}
    expected = [("events", dt.date(2024, 1, 2), 3, 2), ("events", dt.date(2024, 1, 3), 1, 0), ("events", None, 2, 2)]
    for _ in range(2):
        land_log(log, root, "events")
        assert _plain(landed_rows(spark, root, tables)) == expected
    assert _plain(spark.read.parquet(f"{root}/events/year=2024/month=01/day=02")) == _plain(spark.createDataFrame(rows[:3], schema))
    land_log(spark.createDataFrame([("d", "new", "2024-01-03"), ("e", "new", "never")], schema), root, "events", export="later")
    assert _plain(landed_rows(spark, root, tables)) == [expected[0], ("events", dt.date(2024, 1, 3), 1, 1), ("events", None, 3, 3)]


def test_state_is_read_without_the_folders_it_covers(spark, lake):
    kept = lake[0]("later-days")
    run_range(spark, kept, day(0), day(3))
    copy = usable_copy(spark, kept, day(3))
    dated = [f.split("valid_from=")[1][:10] for f in deciding_rows(spark, kept, day(3)).inputFiles() if "valid_from=" in f]
    assert dated and min(dated) > copy.isoformat()


def test_rebuild_empties_days_that_get_no_version(spark, lake):
    fresh, logs, _ = lake
    kept = fresh("emptied")
    run_range(spark, kept, day(0), day(3))
    rebuild_history_from(spark, kept, day(2), *[log.where(F.lit(False)) for log in logs])
    built = read_history_table(spark, kept).where("not delivered")
    assert built.count() > 0 and built.where(F.col("valid_from") >= F.lit(day(2))).isEmpty()


def test_each_compacted_file_has_a_task_of_its_own(spark):
    months = {dt.date(2024, m, 1): m for m in range(1, 8)}
    rows = spark.createDataFrame([(month, str(k)) for month in months for k in range(200)], "month date, purchase_id string")
    dealt = one_task_per_file(rows, months).groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("month").alias("months")).collect()
    assert [r.months for r in dealt] == [1] * sum(months.values())


def test_stored_tables_are_compressed_well(spark, lake):
    files = [f for f in read_history_table(spark, lake[0]("codec")).inputFiles()]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
