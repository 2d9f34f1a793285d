"""Streaming jobs on generated logs: same history as the backfill, replays
change nothing, and de-duplication keeps each distinct row once."""

import datetime as dt

from pyspark.sql import functions as F

from gmvlake.operators.history import backfill
from gmvlake.operators.reports import daily_approved_gmv
from gmvlake.plans.storage import LakePaths, read_history
from gmvlake.sources.schemas import EXTRA_LOG, ITEM_LOG, LOGS, PURCHASE_LOG
from gmvlake.streaming.dedup import stream_distinct_events
from gmvlake.streaming.state_updates import (
    merge_landed_days,
    publish_landed_days,
    stream_daily_gmv,
    stream_history_updates,
)
from tests.test_equivalence import DAY0, DAYS, _land, _plain, _rows, generate


def _setup(spark, tmp_path):
    p, i, e = generate(seed=11, keys=15)
    logs = (spark.createDataFrame(p, PURCHASE_LOG), spark.createDataFrame(i, ITEM_LOG),
            spark.createDataFrame(e, EXTRA_LOG))
    paths = LakePaths.under(str(tmp_path / "landing"), str(tmp_path / "lake"))
    _land(spark, logs, paths.landing)
    days = [DAY0 - dt.timedelta(days=1) + dt.timedelta(days=n) for n in range(DAYS + 6)]
    markers = str(tmp_path / "markers")
    for n in range(0, len(days), 5):
        publish_landed_days(spark, markers, days[n:n + 5])
    return logs, paths, markers, days


def test_stream_of_landed_days_equals_backfill_and_replay_changes_nothing(spark, tmp_path):
    logs, paths, markers, days = _setup(spark, tmp_path)
    got = stream_history_updates(spark, paths, markers, str(tmp_path / "checkpoint"))
    want = backfill(None, *logs)
    assert _rows(got) == _rows(want)
    merge_landed_days(spark, paths, days[5:10])
    assert _rows(read_history(spark, paths)) == _rows(want)


def test_live_daily_gmv_equals_report(spark, tmp_path):
    logs, paths, markers, _ = _setup(spark, tmp_path)
    got = stream_daily_gmv(spark, paths, markers, str(tmp_path / "checkpoint"), str(tmp_path / "result"))
    assert _plain(got) == _plain(daily_approved_gmv(backfill(None, *logs)))


def test_stream_dedup_keeps_each_distinct_row_once(spark, tmp_path):
    p, _, _ = generate(seed=3, keys=10)
    log = spark.createDataFrame(p + p[:5], PURCHASE_LOG)
    source = tmp_path / "logs"
    log.repartition(4).write.parquet(str(source / LOGS["purchase"][0]))
    got = stream_distinct_events(spark, str(source), "purchase", str(tmp_path / "out"),
                                 str(tmp_path / "checkpoint"), files_per_batch=1)
    assert _plain(got) == _plain(log.distinct())
    assert got.where(F.col("purchase_id").isNull()).count() == log.where(F.col("purchase_id").isNull()).distinct().count()
