"""Exact money sums, restatements, serving tables and the row hash. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.functions.hashing import row_hash
from gmvlake.functions.money import exact_sum
from gmvlake.operators.approx import approx_distinct_buyers
from gmvlake.operators.reports import fact_purchase_rows, gmv_restatements
from gmvlake.sources.catalog import declare_table

A, B = dt.date(2024, 1, 31), dt.date(2024, 2, 29)


def test_sums_do_not_depend_on_row_order(spark):
    values = [(0.1,), (1e10,), (0.2,), (-1e10,), (0.3,), (None,)]
    up = spark.createDataFrame(values, "v double").coalesce(1).agg(exact_sum("v")).first()[0]
    down = spark.createDataFrame(values[::-1], "v double").coalesce(1).agg(exact_sum("v")).first()[0]
    assert up == down == 0.6


def test_one_cent_on_a_large_group_is_a_restatement(spark):
    month = "2024-01"
    closes = spark.createDataFrame(
        [(A, month, "nacional", 5e10), (B, month, "nacional", 50000000000.01), (A, month, None, 7.5), (B, month, None, 7.5), (B, month, "new", 3.0)],
        "as_of_date date, reference_month string, subsidiary string, monthly_gmv double")
    found = {r.subsidiary: r.change for r in gmv_restatements(closes, A, B).collect()}
    assert found == {"nacional": 0.01, "new": 3.0}


def test_declaring_a_table_never_replaces_another_one(spark, tmp_path):
    schema = T.StructType([T.StructField("v", T.LongType())])
    spark.range(3).selectExpr("id as v").write.parquet(str(tmp_path / "a"))
    spark.range(5).selectExpr("id as v").write.parquet(str(tmp_path / "b"))
    spark.sql("DROP TABLE IF EXISTS someone_elses")
    spark.range(7).write.saveAsTable("someone_elses")
    try:
        with pytest.raises(ValueError):
            declare_table(spark, "someone_elses", schema, [], str(tmp_path / "a"))
        assert spark.table("someone_elses").count() == 7
        assert declare_table(spark, "declared_here", schema, [], str(tmp_path / "a")).count() == 3
        assert declare_table(spark, "declared_here", schema, [], str(tmp_path / "b")).count() == 5
        assert spark.read.parquet(str(tmp_path / "a")).count() == 3
    finally:
        spark.sql("DROP TABLE IF EXISTS someone_elses")
        spark.sql("DROP TABLE IF EXISTS declared_here")


def test_hash_ignores_the_session_zone(spark):
    row = spark.sql("SELECT timestamp_ntz'2023-03-12 02:30:00' AS order_date")
    zone, digests = spark.conf.get("spark.sql.session.timeZone"), set()
    for name in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", name)
        digests.add(row.select(row_hash(names=["order_date"])).first()[0])
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert digests == {spark.range(1).select(F.sha2(F.lit("2023-03-12 02:30:00"), 256)).first()[0]}


def test_ids_beyond_a_bigint_are_left_out_of_the_serving_table(spark):
    rows = [("12", True), ("12345678901234567890", True), ("x1", True), ("13", False)]
    history = spark.createDataFrame([(i, c, A, "nacional", 2, 1.5) for i, c in rows],
                                    "purchase_id string, is_current boolean, transaction_date date, subsidiary string, item_quantity int, unit_price double")
    assert [(r.purchase_id, float(r.item_gmv)) for r in fact_purchase_rows(history).collect()] == [(12, 3.0)]


def test_distinct_buyers_of_small_groups_are_exact(spark):
    rows = [("p", f"b{i % 7}", dt.datetime(2024, 1, 2)) for i in range(50)] + [("q", None, dt.datetime(2024, 1, 2))]
    events = spark.createDataFrame(rows, "producer_id string, buyer_id string, order_date timestamp_ntz")
    assert [(r.producer_id, r.buyers) for r in approx_distinct_buyers(events).collect()] == [("p", 7)]
