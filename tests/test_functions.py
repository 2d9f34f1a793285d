import datetime as dt

import pytest
from pyspark.sql import functions as F

from gmvlake.functions.days import day_folder, day_spine, landing_day, month_ends
from gmvlake.functions.hashing import TRACKED, pack_hash, restore_hash, row_hash, strip_hash, unpack_hash

# Published hash vectors: product, subsidiary, quantity, unit price -> SHA-256.
HASH_VECTORS = [
    ("696969", "internacional", 10, 60.00, "fbc08e976a9accf36d2b3c0b08e32263473e87eac602a4ce72d4a3ac8bef476b"),
    ("696969", "nacional", 10, 60.00, "2b9b6745224440d85c517df3532970d5223a58435b3ba621d1b18d7c1e748812"),
    ("696969", "internacional", 10, 55.00, "828a0b2127c5ac8df2810d8502c570a0a7dc38b6e310ac69aba2771f74a612df"),
    ("808080", "internacional", 120, 2400.00, "7eaf0a4396bf1006a05a8cbea7333253731121bc9ffc26aa77ac4a8f2280ffd3"),
    ("373737", "nacional", 2, 2000.00, "b08af138e52829c5b39a979c3c809b64c8ca7395c9a55fff5a4c679a370041a7"),
]


def test_hash_vectors(spark):
    df = spark.createDataFrame([v[:4] for v in HASH_VECTORS],
                               "product_id string, subsidiary string, item_quantity int, unit_price double")
    got = df.select(row_hash(names=["product_id", "subsidiary", "item_quantity", "unit_price"]).alias("h"))
    assert [r.h for r in got.collect()] == [v[4] for v in HASH_VECTORS]


def test_hash_renders_null_as_empty_and_timestamps_without_fraction(spark):
    df = spark.createDataFrame([(None, dt.datetime(2023, 1, 2, 3, 4, 5))], "a string, order_date timestamp_ntz")
    got = df.select(row_hash(names=["a", "order_date"]).alias("h"),
                    F.sha2(F.lit("||2023-01-02 03:04:05"), 256).alias("want")).first()
    assert got.h == got.want


def test_landing_day_parses_first_ten_characters(spark):
    rows = [("2023-01-05",), ("2023-01-05 10:11:12",), ("2023-02-30",), ("junk",), ("2023-1-05",), (None,)]
    got = spark.createDataFrame(rows, "s string").select(landing_day("s").alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None, None, None]


def test_day_spine_defaults_to_yesterday_and_rejects_reversed_range():
    today = dt.date(2024, 3, 1)
    assert day_spine(today=today) == [dt.date(2024, 2, 29)]
    assert day_spine("2024-02-27", None, today=today) == [dt.date(2024, 2, 27), dt.date(2024, 2, 28),
                                                         dt.date(2024, 2, 29)]
    with pytest.raises(ValueError):
        day_spine("2024-02-02", "2024-02-01")


def test_month_ends_and_folders():
    assert month_ends(dt.date(2023, 11, 5), dt.date(2024, 2, 1)) == [
        dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    assert day_folder("/lake", "purchase_events", "2023-01-05 10:00:00") == \
        "/lake/purchase_events/year=2023/month=01/day=05"


def test_hashes_are_packed_without_loss(spark):
    hashes = ["ab" * 32, "AB" * 32, "no hash", "abc", "", None]  # made up for the test
    rows = spark.createDataFrame([(h,) for h in hashes], "hash_diff string")
    assert [r[0] for r in unpack_hash(pack_hash(rows)).collect()] == hashes
    assert [r["_packed"] is not None for r in pack_hash(rows).collect()][:4] == [True, False, False, False]


def test_own_hashes_are_left_out_and_come_back(spark):
    values = spark.createDataFrame([("1",), ("2",), ("3",), (None,)], "buyer_id string")
    values = values.withColumns({c: F.lit(None).cast("string") for c in TRACKED if c != "buyer_id"})
    rows = values.withColumn("hash_diff", F.when(F.col("buyer_id") == "1", row_hash()).when(F.col("buyer_id") == "2", "ab").when(F.col("buyer_id") == "3", "no hex"))
    stripped = strip_hash(rows)
    assert [(r._own, r._packed, r.hash_diff) for r in stripped.collect()] == [(True, None, None), (False, b"\xab", None), (False, None, "no hex"), (False, None, None)]
    assert restore_hash(stripped).select(rows.columns).collect() == rows.collect()
