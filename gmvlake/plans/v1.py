"""The older local job, kept for comparison with its published outputs.

Per processed day D it (1) rebuilds a snapshot of every purchase from all
events landed up to D, (2) merges the snapshot into a history that only
closes changed versions and inserts purchases with no current version (a
changed purchase gets its new version only on a later run), and (3) sums
GMV per month over every stored snapshot, so a purchase counts once per
snapshot day. The totals are therefore not GMV; the current reports use
``operators.reports`` instead.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.functions.days import day_spine, parse_day, reference_month
from gmvlake.functions.hashing import row_hash
from gmvlake.functions.money import exact_sum, item_gmv
from gmvlake.operators.history import totals_as_of
from gmvlake.operators.latest import comparable_winners
from gmvlake.operators.state import (
    EXTRA_TIES,
    ITEM_TIES,
    PURCHASE_TIES,
    snapshot_as_of,
    usable_events,
)
from gmvlake.sources.sinks import read_partitioned, replace_partition

# Attributes the older job tracks for change detection, in hash order.
V1_TRACKED = ["product_id", "subsidiary", "item_quantity", "unit_price"]

V1_HISTORY_COLUMNS = ["purchase_id", "valid_from", "valid_to", "is_current", "product_id",
                      "subsidiary", "item_quantity", "unit_price", "item_gmv"]

V1_SNAPSHOT_TABLE = T.StructType([
    T.StructField("purchase_id", T.StringType(), True),
    T.StructField("buyer_id", T.StringType(), True),
    T.StructField("producer_id", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("subsidiary", T.StringType(), True),
    T.StructField("item_quantity", T.IntegerType(), True),
    T.StructField("unit_price", T.DoubleType(), True),
    T.StructField("item_gmv", T.DoubleType(), True),
    T.StructField("transaction_date", T.DateType(), True),
])

V1_HISTORY_TABLE = T.StructType([
    T.StructField("purchase_id", T.StringType(), True),
    T.StructField("valid_from", T.DateType(), True),
    T.StructField("valid_to", T.DateType(), True),
    T.StructField("is_current", T.BooleanType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("subsidiary", T.StringType(), True),
    T.StructField("item_quantity", T.IntegerType(), True),
    T.StructField("unit_price", T.DoubleType(), True),
    T.StructField("item_gmv", T.DoubleType(), True),
    T.StructField("hash_diff", T.StringType(), True),
])


def close_or_insert_v1(history: DataFrame, snapshot: DataFrame, day) -> DataFrame:
    """The older merge: close changed current versions, insert unknown ones.

    Every stored row is kept. A current version whose tracked attributes
    differ NULL-safely from the snapshot gets valid_to = day and is no
    longer current, with no successor added. A snapshot purchase with no
    current version gains an open version from day with its snapshot
    values.
    """
    day = parse_day(day)
    snap = snapshot.select("purchase_id", *[F.col(a).alias(f"s_{a}") for a in V1_TRACKED],
                           F.col("item_gmv").alias("s_item_gmv"), F.lit(True).alias("s_known"))
    current = history.where(F.col("is_current"))
    differs = reduce(or_, [~F.col(a).eqNullSafe(F.col(f"s_{a}")) for a in V1_TRACKED])
    closed = F.coalesce(F.col("is_current") & F.col("s_known") & differs, F.lit(False))
    kept = history.join(snap, "purchase_id", "left").select(
        "purchase_id", "valid_from",
        F.when(closed, F.lit(day)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        *V1_TRACKED, "item_gmv")
    inserted = snap.join(current.select("purchase_id"), "purchase_id", "left_anti").select(
        "purchase_id", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), *[F.col(f"s_{a}").alias(a) for a in V1_TRACKED],
        F.col("s_item_gmv").alias("item_gmv"))
    return kept.unionByName(inserted).select(*V1_HISTORY_COLUMNS)


def snapshot_totals_v1(purchases: DataFrame, items: DataFrame, extras: DataFrame,
                       days: list[dt.date]) -> DataFrame:
    """GMV summed over the snapshots of every day in ``days``, in one job.

    For each snapshot day S the older snapshot holds purchases with a
    purchase event up to S and their latest item and subsidiary; its rows
    carry transaction_date S, so they group under S's month.

    The latest events landed so far hold from a purchase's landing day to its
    next one; totals of the listed days come from where such states begin and end.
    """
    days = sorted({parse_day(d) for d in days})
    last = days[-1]
    winners = comparable_winners({
        "p": (usable_events(purchases, end=last), PURCHASE_TIES, ["purchase_id"]),
        "i": (usable_events(items, end=last), ITEM_TIES, ["item_quantity", "purchase_value"]),
        "e": (usable_events(extras, end=last), EXTRA_TIES, ["subsidiary"]),
    }, ["purchase_id", "day"])
    ordered = Window.partitionBy("purchase_id").orderBy("day")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = winners.select("day", F.lead("day").over(ordered).alias("next_day"),
                            *[F.max(tag).over(running).alias(tag) for tag in ("p", "i", "e")])
    states = states.where(F.col("p").isNotNull()).select(
        "day", "next_day", F.col("e.row.subsidiary").alias("subsidiary"),
        item_gmv("i.row.item_quantity", "i.row.purchase_value").alias("item_gmv"))
    daily = totals_as_of(states, days, ["subsidiary"], "item_gmv", "day", "next_day", "snapshot_day")
    return (daily.groupBy(reference_month("snapshot_day").alias("reference_month"), "subsidiary")
            .agg(exact_sum("total").alias("total"))
            .withColumn("as_of_date", F.lit(last)))


def v1_range_run(spark: SparkSession, purchases: DataFrame, items: DataFrame, extras: DataFrame,
                 root: str, start, end) -> DataFrame:
    """Run the older job for each day from start to end; returns its history.

    Tables under ``root``: ``snapshot`` (partitioned by snapshot day),
    ``history/as_of=D`` (the whole older-form history after day D; each
    day writes a new folder, never the one it reads) and ``monthly``
    (totals over every stored snapshot, partitioned by as_of_date).
    """
    root = root.rstrip("/")
    snapshot_root, monthly_root = f"{root}/snapshot", f"{root}/monthly"
    previous: str | None = None
    for day in day_spine(start, end):
        snap = snapshot_as_of(purchases, items, extras, day)
        replace_partition(snap.drop("transaction_date"), snapshot_root, "transaction_date", day)
        stored_snap = read_partitioned(spark, snapshot_root, V1_SNAPSHOT_TABLE)
        today = stored_snap.where(F.col("transaction_date") == F.lit(day))
        if previous is None:
            history = today.select(
                "purchase_id", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                F.lit(True).alias("is_current"), *V1_TRACKED, "item_gmv")
        else:
            history = close_or_insert_v1(read_partitioned(spark, previous, V1_HISTORY_TABLE), today, day)
        target = f"{root}/history/as_of={day.isoformat()}"
        history.withColumn("hash_diff", row_hash(names=V1_TRACKED)).write.mode("overwrite").parquet(target)
        previous = target
        totals = (stored_snap.groupBy(reference_month("transaction_date").alias("reference_month"),
                                      "subsidiary")
                  .agg(F.sum("item_gmv").alias("monthly_gmv")))
        replace_partition(totals.coalesce(1), monthly_root, "as_of_date", day)
    return read_partitioned(spark, previous, V1_HISTORY_TABLE).select(*V1_HISTORY_COLUMNS)
