"""Winning events carry each value once. All rows are made up for the tests."""

import datetime as dt

from gmvlake.operators.latest import tagged_winners


def test_winning_values_go_through_the_shuffle_once(spark):
    time = dt.datetime(2024, 1, 2, 3, 4, 5, 600000)
    rows = [("a", time, 9, 0.1, time, "x"), ("a", time, 10, 1e300, None, "y"), ("b", time, None, None, None, None)]
    log = spark.createDataFrame(rows, "k string, transaction_datetime timestamp_ntz, n int, amount double, at timestamp_ntz, note string")
    payload = ["n", "amount", "at", "note"]
    winners = tagged_winners({"e": (log, payload, payload)}, ["k"])
    # 9 is greater than 10 as text.
    assert [tuple(r.e) for r in winners.orderBy("k").collect()] == [(9, 0.1, time, "x"), (None, None, None, None)]
    assert "row" not in winners._jdf.queryExecution().optimizedPlan().toString().replace("Arrow", "")
