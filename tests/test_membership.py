"""Rows left out before a shuffle. All rows are made up for the tests."""

from pyspark.sql import functions as F

from gmvlake.operators.membership import possibly_among


def test_rows_of_all_keys_stay_and_most_others_go(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("purchase_id"))
    keys = rows.where("purchase_id % 10 = 0")
    found = possibly_among(rows, keys.unionByName(keys), "purchase_id")
    assert found.columns == ["purchase_id"]
    assert found.where("purchase_id % 10 = 0").count() == 2_000
    assert found.count() < 8_000
    assert possibly_among(rows, keys.where("false"), "purchase_id").isEmpty()
