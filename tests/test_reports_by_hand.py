"""Reports and log checks over a few made-up purchases, with results worked out by hand."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gmvlake.operators import quality, reports
from gmvlake.sources.sinks import write_partitioned
from gmvlake.streaming.state_updates import publish_landed_days, run_stream
from tests.helpers import items, purchases, ts

SCHEMA = """purchase_id string, valid_from date, valid_to date, transaction_date date, producer_id string, buyer_id string,
    subsidiary string, purchase_status string, order_date timestamp_ntz, release_date timestamp_ntz,
    item_quantity int, unit_price double, item_gmv double"""


def day(text):
    return dt.date.fromisoformat(text)


JAN, FEB = day("2023-01-01"), day("2023-02-01")


@pytest.fixture(scope="module")
def history(spark):
    """Purchase c was closed without a successor; d has no subsidiary, producer or amount."""
    a = (day("2023-01-10"), "1", "b1"), (ts("2023-01-10 08:00:00"), ts("2023-01-11 08:00:00"), 1)
    b = (day("2023-01-15"), "1", "b1"), (ts("2023-01-10 09:00:00"), None, 1)
    rows = [
        ("a", day("2023-01-10"), day("2023-02-05"), *a[0], "nacional", "INICIADA", *a[1], 100.0, 100.0),
        ("a", day("2023-02-05"), None, *a[0], "internacional", "APROVADA", *a[1], 120.0, 120.0),
        ("b", day("2023-01-15"), day("2023-01-20"), *b[0], None, "APROVADA", *b[1], 50.0, 50.0),
        ("b", day("2023-01-20"), None, *b[0], "nacional", "REEMBOLSADA", *b[1], 50.0, 50.0),
        ("c", day("2023-01-12"), day("2023-01-31"), day("2023-01-12"), "2", "b2", "nacional", "APROVADA", None, None, 1, 10.0, 10.0),
        ("d", FEB, None, FEB, None, "b3", None, "APROVADA", ts("2023-02-01 00:00:00"), ts("2023-02-01 12:00:00"), None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA).withColumn("is_current", F.col("valid_to").isNull())


def rows(df, *columns):
    found = df.select(*columns) if columns else df
    return sorted(map(tuple, found.collect()), key=str)


def test_changes_between_versions(history):
    assert rows(reports.status_transitions(history)) == [("APROVADA", "REEMBOLSADA", 1, 1), ("INICIADA", "APROVADA", 1, 1)]
    assert rows(reports.subsidiary_switches(history)) == [("a", 1, "nacional", "internacional")]
    assert rows(reports.version_counts(history)) == [(False, 3), (True, 3)]


def test_producers_and_buyers(history):
    assert rows(reports.refund_rate_by_producer(history)) == [("1", 2, 1, 0.5), (None, 1, 0, 0.0)]
    assert rows(reports.release_lag_by_producer(history)) == [("1", 1, 24.0, 24.0), (None, 1, 12.0, 12.0)]
    assert rows(reports.buyer_repeat_purchases(history)) == [("b1", 2, 120.0, ts("2023-01-10 08:00:00"))]
    monthly = reports.producer_monthly_gmv(history)
    assert rows(monthly) == [("1", JAN, 120.0, 1), (None, FEB, None, 1)]
    assert rows(reports.top_producers_by_month(monthly)) == [(JAN, "1", 120.0, 1)]


def test_days_and_months(history):
    assert rows(reports.daily_purchase_funnel(history)) == [
        (day("2023-01-10"), 2, 1, 0, 1, 0, 0), (FEB, 1, 1, 0, 0, 0, 0)]
    assert [tuple(r) for r in reports.daily_approved_gmv(history).collect()] == [
        (FEB, None, None), (day("2023-01-10"), "internacional", 120.0)]
    assert rows(reports.monthly_gmv_current(history)) == [
        (JAN, "internacional", 120.0, 1), (JAN, "nacional", 50.0, 1), (FEB, None, None, 1)]


def test_version_numbers_and_preview(history):
    lines = reports.history_analysis(history).where("purchase_id = 'a'")
    assert rows(lines, "line", "valid_from") == [(1, day("2023-02-05")), (2, day("2023-01-10"))]
    assert [tuple(r) for r in reports.history_preview(history, 3).select("purchase_id", "valid_from").collect()] == [
        ("a", day("2023-01-10")), ("a", day("2023-02-05")), ("b", day("2023-01-15"))]


def test_closes_follow_each_purchase(history):
    following = F.lead("valid_from").over(Window.partitionBy("purchase_id").orderBy("valid_from"))
    versions = history.withColumn("_next_from", following)
    days = [day("2023-01-09"), day("2023-01-16"), day("2023-01-31"), day("2023-02-28")]
    closes = reports.closes_as_of(versions, days)
    assert rows(closes, "as_of_date", "reference_month", "subsidiary", "monthly_gmv") == sorted([
        (days[1], JAN, "nacional", 110.0), (days[1], JAN, None, 50.0),
        (days[2], JAN, "nacional", 160.0),
        (days[3], JAN, "internacional", 120.0), (days[3], JAN, "nacional", 60.0), (days[3], FEB, None, None)], key=str)
    assert rows(reports.subsidiary_totals(closes)) == [("internacional", 120.0), ("nacional", 60.0), (None, None)]


def test_price_corrections_within_and_between_days(spark):
    log = items(spark, [
        ("2023-01-01 10:00:00", "x", "p", 1, 5.0), ("2023-01-01 10:00:00", "x", "p", 1, 5.0),
        ("2023-01-02 09:00:00", "x", "p", 1, 7.0), ("2023-01-02 10:00:00", "x", "p", 1, 5.0),
        ("2023-01-01 10:00:00", "same", "p", 1, 5.0), ("2023-01-03 10:00:00", "same", "p", 1, 5.0),
        ("2023-01-01 10:00:00", "tie", "p", 1, 9.0), ("2023-01-01 10:00:00", "tie", "p", 1, 8.0),
        ("2023-01-01 10:00:00", None, "p", 1, 9.0), ("2023-01-01 11:00:00", "x", "p", 1, None)])
    assert rows(quality.price_corrections(log)) == [("tie", 8.0, 9.0, 1), ("x", 5.0, 5.0, 2)]


def test_events_before_their_purchase(spark, history):
    bought = purchases(spark, [("2023-01-02 10:00:00", "x", "b", "p", None)])
    log = items(spark, [
        ("2023-01-01 10:00:00", "x", "p", 1, 5.0), ("2023-01-01 10:00:00", "x", "p", 1, 5.0), ("2023-01-03 10:00:00", "x", "p", 1, 5.0),
        ("2023-01-01 10:00:00", "never", "p", 1, 5.0), ("2023-01-01 10:00:00", "a", "p", 1, 5.0)])
    assert rows(quality.orphan_events(bought, {"items": log}, history)) == [("items", day("2023-01-01"), 3, 2)]


def test_large_day_is_written_by_several_tasks(spark, tmp_path):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "16k")
    try:
        log = spark.range(0, 40_000, 1, 8).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(9).alias("day"))
        write_partitioned(log, str(tmp_path / "table"), ["day"], sort_within=("id",))
    finally:
        spark.conf.set(setting, before)
    assert len(list(Path(tmp_path / "table" / "day=9").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "table")).count() == 40_000


def test_batch_numbers_go_on_after_a_restart(spark, tmp_path):
    markers, seen = str(tmp_path / "markers"), []
    for landed in (JAN, FEB):
        publish_landed_days(spark, markers, [landed])
        run_stream(spark, markers, str(tmp_path / "checkpoint"), lambda days, number: seen.append((number, days)))
    assert seen == [(0, [JAN]), (1, [FEB])]


def test_each_changed_purchase_has_one_cause(spark):
    day = lambda n: dt.date(2024, 1, n)
    feb = dt.date(2024, 2, 1)
    rows = [("amount", day(1), day(9), day(1), "nacional", 10.0), ("amount", day(9), None, day(1), "nacional", 12.5),
            ("month", day(1), day(9), day(1), "nacional", 5.0), ("month", day(9), None, feb, "internacional", 6.0),
            ("side", day(1), day(9), day(1), None, 3.0), ("side", day(9), None, day(1), "nacional", 3.0),
            ("new", day(7), day(8), day(7), "nacional", 99.0), ("new", day(8), None, day(7), "nacional", 1.0),
            ("same", day(1), day(9), day(1), "nacional", 7.0), ("same", day(9), None, day(2), "nacional", 7.0),
            ("later", day(20), None, day(1), "nacional", 50.0)]
    versions = spark.createDataFrame(rows, "purchase_id string, valid_from date, _next_from date, transaction_date date, subsidiary string, item_gmv double")
    found = {(r.reference_month, r.subsidiary, r.cause): (float(r.change), r.purchases) for r in reports.gmv_change_causes(versions, day(5), day(10)).collect()}
    assert found == {
        (day(1), "nacional", "amount"): (2.5, 1), (day(1), "nacional", "month"): (-5.0, 1), (feb, "internacional", "month"): (6.0, 1),
        (day(1), None, "subsidiary"): (-3.0, 1), (day(1), "nacional", "subsidiary"): (3.0, 1), (day(1), "nacional", "new"): (1.0, 1)}
