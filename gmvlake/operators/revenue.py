"""Revenue rankings over the static purchase and item tables.

A purchase points at its item by (``prod_item_id``, ``prod_item_partition``);
unmatched rows on either side drop. Only released purchases count (non-NULL
``release_date``). A line's revenue is ``item_quantity * purchase_value``;
NULL in either adds nothing, and a group with only such lines has NULL
revenue (SQL ``SUM`` semantics).

Plan shape: the filters on ``release_date`` and ``order_date`` are plain
column comparisons, so they reach the Parquet scan. The join is an
equi-join on the two item keys (sort-merge at scale, adaptive execution may
switch it to a broadcast at runtime when one side turns out small). Every
ranking aggregates first with map-side combining, so the hot producer is
collapsed before the shuffle, and ranks with a window limit
(``WindowGroupLimit``) or a top-N (``TakeOrderedAndProject``) so no sort
of the full result is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.functions.days import parse_day
from gmvlake.operators.ranking import numbered

ITEM_KEYS = ["prod_item_id", "prod_item_partition"]


def _midnight(day: dt.date):
    """Zone-free timestamp literal for the start of ``day``.

    Built from text so the session time zone never shifts the bound.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def released_in_period(purchases: DataFrame, start=None, end=None) -> DataFrame:
    """Released purchases, optionally with order day in [start, end]."""
    out = purchases.where(F.col("release_date").isNotNull())
    if start is not None:
        out = out.where(F.col("order_date") >= _midnight(parse_day(start)))
    if end is not None:
        out = out.where(F.col("order_date") < _midnight(parse_day(end) + dt.timedelta(days=1)))
    return out


def revenue_lines(purchases: DataFrame, items: DataFrame, start=None, end=None) -> DataFrame:
    """One revenue line per released purchase joined to its item."""
    p = released_in_period(purchases, start, end).select(
        "purchase_id", "producer_id", "order_date", *ITEM_KEYS)
    i = items.select(*ITEM_KEYS, "product_id", "item_quantity", "purchase_value")
    joined = p.join(i, ITEM_KEYS, "inner")
    return joined.select(
        "purchase_id", "producer_id", "product_id", "order_date", "item_quantity", "purchase_value",
        (F.col("item_quantity") * F.col("purchase_value")).alias("revenue"),
    )


def producer_revenue(purchases: DataFrame, items: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue and number of purchases per producer (NULL is a group)."""
    lines = revenue_lines(purchases, items, start, end)
    return lines.groupBy("producer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count("purchase_id").alias("purchases"),
    )


def producer_product_revenue(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and quantity per producer and product."""
    lines = revenue_lines(purchases, items)
    return lines.groupBy("producer_id", "product_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("item_quantity").cast("bigint").alias("quantity"),
    )


def top_producers(purchases: DataFrame, items: DataFrame, year: int = 2021, n: int = 50) -> DataFrame:
    """The ``n`` producers with the highest revenue from orders in ``year``.

    The year is the half-open range [Jan 1, next Jan 1), so all of 31
    December counts. Ties go to the smaller producer id; NULL revenue and
    the NULL producer rank last.
    """
    revenue = producer_revenue(purchases, items, dt.date(year, 1, 1), dt.date(year, 12, 31))
    return (revenue.select("producer_id", "revenue")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("producer_id").asc_nulls_last())
            .limit(n))


def top_products_per_producer(purchases: DataFrame, items: DataFrame, k: int = 2) -> DataFrame:
    """Each producer's ``k`` products with the highest revenue, over all years."""
    revenue = producer_product_revenue(purchases, items)
    w = Window.partitionBy("producer_id").orderBy(F.col("revenue").desc_nulls_last(),
                                                  F.col("product_id").asc_nulls_last())
    ranked = revenue.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("producer_id", "product_id", "revenue", "rank")


def producer_revenue_by_year(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per order year and producer, with the producer's rank in the year."""
    lines = revenue_lines(purchases, items)
    by_year = lines.groupBy(F.year("order_date").alias("year"), "producer_id").agg(
        F.sum("revenue").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("producer_id").asc_nulls_last()]
    return numbered(by_year, ["year"], order, "rank").select("year", "producer_id", "revenue", "rank")
