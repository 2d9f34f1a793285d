"""Approximate aggregates: distinct buyers, price quantiles, frequent products.

All three are single aggregations with mergeable partial states, so they
combine on the map side and the shuffle carries one sketch per group and
task, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.functions.days import reference_month
from gmvlake.operators.reports import current_versions

# Log2 of a sketch's registers: a relative standard deviation under 1%. Sketches
# of small groups hold only the values they have seen.
SKETCH_LOG_SIZE = 14
# percentile_approx accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Estimated distinct buyers per producer and order month."""
    ev = purchases.where(F.col("producer_id").isNotNull() & F.col("buyer_id").isNotNull()
                         & F.col("order_date").isNotNull())
    return ev.groupBy("producer_id", reference_month(F.to_date("order_date")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("buyer_id", F.lit(SKETCH_LOG_SIZE))).alias("buyers"))


def approx_price_quantiles(history: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of unit price per subsidiary."""
    cur = current_versions(history).where(F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return cur.groupBy("subsidiary").agg(q.alias("q")).select(
        "subsidiary", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def frequent_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the item events.

    Counts are exact: a grouped count is one pass over the events with
    map-side combining, and the shuffle carries one partial count per
    product and task, which is as small as a frequent-items sketch would
    be. Exact counts never overestimate and meet any error bound. The total
    N is a scalar subquery over the same counts.
    """
    counts = (items.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("events")))
    total = counts.select(F.sum("events")).scalar()
    return counts.where(F.col("events") >= F.lit(share) * total)
