"""Plan shape: built-in expressions only, no cartesian products, pushed filters."""

from gmvlake.operators.history import backfill
from gmvlake.plans import jobs, lake
from gmvlake.sources.readers import read_stored_history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_plan_is_jvm_side_and_shuffles_twice(spark, sf001):
    plan = _plan(backfill(read_stored_history(spark, sf001), *lake.logs(spark, sf001)))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    # One exchange for the (purchase, day) winners, one for the per-purchase windows.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan


def test_ranking_pushes_filters_to_the_scan(spark, sf001):
    df = jobs.top_producers_2021(spark, sf001)
    plan = _plan(df)
    pushed = plan[plan.index("PushedFilters: [IsNotNull(order_date)"):]
    pushed = pushed[:pushed.index("]")]
    for f in ("IsNotNull(release_date)", "GreaterThanOrEqual(order_date,2021-01-01T00:00)"):
        assert f in pushed
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_uses_a_window_limit(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.top2_products_per_producer(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.version_counts(spark, sf001))
    assert "ReadSchema: struct<is_current:boolean>" in plan
