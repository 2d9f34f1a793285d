"""Edge cases of state, history, readers, writers and rankings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gmvlake.operators.history import backfill
from gmvlake.operators.revenue import top_producers
from gmvlake.operators.state import latest_purchase_state, purchase_state_full, snapshot_as_of
from gmvlake.sources.readers import conform, read_day_batch
from gmvlake.sources.schemas import PRODUCT_ITEM_RANKING, PURCHASE_LOG, PURCHASE_RANKING
from gmvlake.sources.sinks import read_partitioned, replace_partition, write_if_nonempty
from tests.helpers import extras, items, purchases


def _versions(df, pid):
    return df.where(F.col("purchase_id") == pid).orderBy("valid_from").collect()


def test_same_timestamp_tie_goes_to_greater_row_as_text(spark):
    p = purchases(spark, [
        ("2023-01-01 10:00:00", "1", "10", "p1", "INICIADA"),
        ("2023-01-01 10:00:00", "1", "9", "p0", "APROVADA"),
    ])
    row = latest_purchase_state(p).first()
    # '9' > '10' as text, and all columns come from that one event.
    assert (row.buyer_id, row.producer_id, row.purchase_status) == ("9", "p0", "APROVADA")


def test_null_in_latest_event(spark):
    p = purchases(spark, [("2023-01-01 10:00:00", "1", "b1", "p1", "INICIADA"),
                          ("2023-01-02 10:00:00", "1", None, "p1", "APROVADA")])
    i = items(spark, [("2023-01-01 10:00:00", "1", "x", 1, 10.0)])
    e = extras(spark, [])
    assert snapshot_as_of(p, i, e, "2023-01-02").first().buyer_id is None
    hist = _versions(backfill(None, p, i, e), "1")
    assert [v.buyer_id for v in hist] == ["b1", "b1"]
    assert hist[-1].purchase_status == "APROVADA"


def test_value_then_null_on_same_day_keeps_earlier_days_value(spark):
    p = purchases(spark, [("2023-01-01 10:00:00", "1", "b", "p", "INICIADA")])
    i = items(spark, [])
    e = extras(spark, [("2023-01-01 10:00:00", "1", "nacional"),
                       ("2023-01-02 10:00:00", "1", "internacional"),
                       ("2023-01-02 11:00:00", "1", None)])
    hist = _versions(backfill(None, p, i, e), "1")
    assert [v.subsidiary for v in hist] == ["nacional"]


def test_purchase_without_item(spark):
    p = purchases(spark, [("2023-01-01 10:00:00", "1", "b", "p", "INICIADA")])
    i, e = items(spark, []), extras(spark, [])
    assert snapshot_as_of(p, i, e, "2023-01-01").first().item_gmv is None
    assert purchase_state_full(p, i, e).first().item_gmv == 0.0


def test_unchanged_repeat_opens_no_version_and_a_b_a_opens_three(spark):
    p = purchases(spark, [("2023-01-01 10:00:00", "1", "b", "p", "INICIADA"),
                          ("2023-02-05 10:00:00", "1", "b", "p", "INICIADA"),
                          ("2023-01-01 10:00:00", "2", "b", "p", "A"),
                          ("2023-01-02 10:00:00", "2", "b", "p", "B"),
                          ("2023-01-03 10:00:00", "2", "b", "p", "A")])
    hist = backfill(None, p, items(spark, []), extras(spark, []))
    one = _versions(hist, "1")
    assert len(one) == 1 and one[0].transaction_date == dt.date(2023, 1, 1)
    assert [v.purchase_status for v in _versions(hist, "2")] == ["A", "B", "A"]


def test_item_changing_only_prod_item_id_keeps_stored_value(spark):
    p = purchases(spark, [("2023-01-01 10:00:00", "1", "b", "p", "INICIADA")])
    i = items(spark, [("2023-01-01 10:00:00", "1", "x", 1, 10.0, {"prod_item_id": "A"}),
                      ("2023-01-05 10:00:00", "1", "x", 1, 10.0, {"prod_item_id": "B"})])
    hist = _versions(backfill(None, p, i, extras(spark, [])), "1")
    assert [v.prod_item_id for v in hist] == ["A"]


def test_landing_day_differs_from_event_day(spark):
    # A late event: it happened on the 1st but landed on the 4th.
    p = purchases(spark, [("2023-01-01 10:00:00", "1", "b", "p", "INICIADA"),
                          ("2023-01-01 12:00:00", "1", "b", "p", "APROVADA",
                           {"transaction_date": "2023-01-04 08:00:00"})])
    hist = _versions(backfill(None, p, items(spark, []), extras(spark, [])), "1")
    assert [(v.valid_from, v.purchase_status) for v in hist] == [
        (dt.date(2023, 1, 1), "INICIADA"), (dt.date(2023, 1, 4), "APROVADA")]


def test_conform_handles_missing_extra_and_mistyped_columns(spark):
    raw = spark.createDataFrame([("1", "not a time", "x", "2023-01-01")],
                                "purchase_id string, transaction_datetime string, junk string, transaction_date string")
    out = conform(raw, PURCHASE_LOG)
    assert out.columns == PURCHASE_LOG.fieldNames()
    row = out.first()
    assert row.transaction_datetime is None and row.buyer_id is None and row.purchase_id == "1"


def test_missing_day_folder_is_empty_and_corrupt_file_fails(spark, tmp_path):
    empty = read_day_batch(spark, str(tmp_path), "purchase", "2023-01-01")
    assert empty.count() == 0 and "day" in empty.columns
    folder = tmp_path / "purchase_events" / "year=2023" / "month=01" / "day=02"
    folder.mkdir(parents=True)
    # A deliberately corrupted file, made up for the test.
    (folder / "part-0.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception):
        read_day_batch(spark, str(tmp_path), "purchase", "2023-01-02").count()


def test_empty_batch_clears_with_replace_and_keeps_with_write_if_nonempty(spark, tmp_path):
    schema = "v int"
    one = spark.createDataFrame([(1,)], schema)
    none = spark.createDataFrame([], schema)
    root = str(tmp_path / "t")
    full_schema = "v int, d date"
    replace_partition(one, root, "d", dt.date(2023, 1, 1))
    assert write_if_nonempty(none, root, "d", dt.date(2023, 1, 1)) is False
    assert read_partitioned(spark, root, spark.createDataFrame([], full_schema).schema).count() == 1
    replace_partition(none, root, "d", dt.date(2023, 1, 1))
    assert read_partitioned(spark, root, spark.createDataFrame([], full_schema).schema).count() == 0


def test_revenue_tie_and_last_hour_of_the_year(spark):
    p = spark.createDataFrame([
        (1, 1, 20, 100, 1, dt.datetime(2021, 12, 31, 23, 59), dt.datetime(2022, 1, 2)),
        (2, 1, 10, 200, 1, dt.datetime(2021, 6, 1), dt.datetime(2021, 6, 2)),
        (3, 1, 30, 300, 1, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)),
    ], PURCHASE_RANKING)
    i = spark.createDataFrame([(100, 1, 7, 1, 5), (200, 1, 8, 1, 5), (300, 1, 9, 1, 99)],
                              "prod_item_id bigint, prod_item_partition int, product_id bigint, "
                              "item_quantity int, purchase_value int")
    i = conform(i, PRODUCT_ITEM_RANKING)
    top = top_producers(p, i, 2021, 1).collect()
    assert [(r.producer_id, float(r.revenue)) for r in top] == [(10, 5.0)]
    both = top_producers(p, i, 2021, 5).collect()
    assert [r.producer_id for r in both] == [10, 20]


def test_copied_stored_versions_count_once(spark, sf001):
    from gmvlake.plans import lake
    from gmvlake.sources.readers import read_stored_history
    stored = read_stored_history(spark, sf001)
    logs = lake.logs(spark, sf001)
    once = backfill(stored, *logs)
    twice = backfill(stored.unionByName(stored.limit(10)), *logs)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
