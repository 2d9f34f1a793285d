"""Data checks on the change logs and on a history.

These watch the delivery of the logs (repeats, lateness, out-of-order
arrival, rows that cannot be placed) and the type-2 rules of a history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.functions.days import landing_day
from gmvlake.operators.history import version_order
from gmvlake.operators.latest import ORDER_COLUMN


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def quarantine_reason():
    """Why a log row cannot be placed, or NULL when it can.

    The first failing check wins: missing or blank id, missing event time,
    landing day that is not a valid date.
    """
    pid = F.col("purchase_id")
    return (F.when(pid.isNull() | (F.trim(pid) == ""), F.lit("missing_id"))
            .when(F.col(ORDER_COLUMN).isNull(), F.lit("missing_time"))
            .when(landing_day("transaction_date").isNull(), F.lit("bad_day")))


def split_quarantine(log: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with source and reason, clean rows unchanged)."""
    tagged = log.withColumn("_reason", quarantine_reason())
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source"), "purchase_id", ORDER_COLUMN, "transaction_date",
        F.col("_reason").alias("reason"))
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    return bad, clean


def duplicate_events(log: DataFrame, source: str) -> DataFrame:
    """Exact repeated rows per landing-day string: groups and extra rows.

    Rows equal in every column (NULLs equal) form a group. Grouping by all
    columns combines on the map side, so a hot repeated row never sits
    whole in one task.
    """
    groups = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return groups.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("n") - 1).alias("extra_rows"),
    ).select(F.lit(source).alias("source"), "transaction_date", "groups", "extra_rows")


def late_arrivals(log: DataFrame, source: str) -> DataFrame:
    """Events per number of days between the event and its landing day."""
    day = landing_day("transaction_date")
    rows = log.where(F.col(ORDER_COLUMN).isNotNull()).select(
        F.datediff(day, F.to_date(F.col(ORDER_COLUMN))).alias("lag_days"), day.alias("day"))
    return (rows.where(F.col("day").isNotNull())
            .groupBy("lag_days").agg(F.count(F.lit(1)).alias("events"))
            .select(F.lit(source).alias("source"), F.col("lag_days").cast("int"), "events"))


def orphan_events(purchases: DataFrame, others: dict[str, DataFrame], history: DataFrame) -> DataFrame:
    """Item and extra events with no purchase event on or before their day.

    An event is early when no purchase event of its purchase has a landing
    day on or before the event's own, and the stored history has no row for
    the purchase. Counts per (source, day).
    """
    first_purchase = (purchases.select("purchase_id", landing_day("transaction_date").alias("pday"))
                      .where(F.col("purchase_id").isNotNull() & F.col("pday").isNotNull())
                      .groupBy("purchase_id").agg(F.min("pday").alias("first_pday")))
    known = history.select("purchase_id").where(F.col("purchase_id").isNotNull()).distinct()
    parts = []
    for source, log in others.items():
        # One row per purchase and day before the joins, however many events a purchase has.
        ev = (log.select("purchase_id", landing_day("transaction_date").alias("day"))
              .where(F.col("purchase_id").isNotNull() & F.col("day").isNotNull())
              .groupBy("purchase_id", "day").agg(F.count(F.lit(1)).alias("n")))
        ev = ev.join(first_purchase, "purchase_id", "left").where(
            F.col("first_pday").isNull() | (F.col("first_pday") > F.col("day")))
        ev = ev.join(known, "purchase_id", "left_anti")
        parts.append(ev.groupBy("day").agg(
            F.sum("n").alias("events"),
            F.count(F.lit(1)).alias("purchases"),
        ).select(F.lit(source).alias("source"), "day", "events", "purchases"))
    return _union(parts)


def price_corrections(items: DataFrame) -> DataFrame:
    """Purchases whose item price changed after the first item event.

    Exact repeats of (purchase, time, price) cannot add a change, so they
    are collapsed first. Changes are then counted within each day of a
    purchase and from one day to the next, so no task sorts all events of a
    purchase.
    """
    ev = (items.where(F.col("purchase_id").isNotNull() & F.col(ORDER_COLUMN).isNotNull()
                      & F.col("purchase_value").isNotNull())
          .select("purchase_id", F.to_date(ORDER_COLUMN).alias("day"), ORDER_COLUMN, "purchase_value").distinct())
    within = Window.partitionBy("purchase_id", "day").orderBy(ORDER_COLUMN, "purchase_value")
    marked = ev.withColumn("changed", F.lag("purchase_value").over(within) != F.col("purchase_value"))
    event = F.struct(ORDER_COLUMN, "purchase_value")
    days = marked.groupBy("purchase_id", "day").agg(
        F.min(event).alias("first"), F.max(event).alias("last"), F.count_if("changed").alias("changes"))
    before = F.lag("last.purchase_value").over(Window.partitionBy("purchase_id").orderBy("day"))
    days = days.withColumn("overnight", F.coalesce(before != F.col("first.purchase_value"), F.lit(False)).cast("int"))
    out = days.groupBy("purchase_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum(F.col("changes") + F.col("overnight")).alias("changes"))
    return out.where(F.col("changes") >= 1).select(
        "purchase_id", F.col("first.purchase_value").alias("first_price"),
        F.col("last.purchase_value").alias("last_price"), "changes")


def history_problems(history: DataFrame) -> DataFrame:
    """(purchase_id, problem) for every broken type-2 rule found.

    Problems: no_current, many_current, bad_interval (valid_to not after
    valid_from), gap_or_overlap (a closed version's valid_to differs from
    the next version's valid_from), open_not_last (open version that is not
    the last), same_hash (adjacent versions with equal hash_diff).
    """
    w = Window.partitionBy("purchase_id").orderBy(*version_order(history))
    nxt_from = F.lead("valid_from").over(w)
    prev_hash = F.lag("hash_diff").over(w)
    rows = history.select(
        "purchase_id", "is_current",
        (F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).alias("bad_interval"),
        (F.col("valid_to").isNotNull() & nxt_from.isNotNull() & (F.col("valid_to") != nxt_from)).alias("gap"),
        (F.col("valid_to").isNull() & nxt_from.isNotNull()).alias("open_not_last"),
        (prev_hash.isNotNull() & (prev_hash == F.col("hash_diff"))).alias("same_hash"),
    )
    per_key = rows.groupBy("purchase_id").agg(
        F.count(F.when(F.col("is_current"), F.lit(1))).alias("current"),
        F.max(F.col("bad_interval").cast("int")).alias("bad_interval"),
        F.max(F.col("gap").cast("int")).alias("gap_or_overlap"),
        F.max(F.col("open_not_last").cast("int")).alias("open_not_last"),
        F.max(F.col("same_hash").cast("int")).alias("same_hash"),
    )
    problems = F.array_compact(F.array(
        F.when(F.col("current") == 0, F.lit("no_current")),
        F.when(F.col("current") > 1, F.lit("many_current")),
        F.when(F.col("bad_interval") == 1, F.lit("bad_interval")),
        F.when(F.col("gap_or_overlap") == 1, F.lit("gap_or_overlap")),
        F.when(F.col("open_not_last") == 1, F.lit("open_not_last")),
        F.when(F.col("same_hash") == 1, F.lit("same_hash")),
    ))
    return per_key.select("purchase_id", F.explode(problems).alias("problem"))


# Subsidiary values the reports expect; anything else is a variant.
KNOWN_SUBSIDIARIES = ["nacional", "internacional"]


def subsidiary_variants(extras: DataFrame, max_length: int = 40) -> DataFrame:
    """Subsidiary values other than the known ones, as delivered.

    Reports group by the subsidiary as stored, so a case or white-space
    variant (``NACIONAL``, `` nacional``) or a junk value splits GMV into
    its own group. One row per distinct delivered value that is not exactly
    a known one: its trimmed, lower-cased form, whether that form is known
    (a fixable variant) or not (junk, also flagged when longer than
    ``max_length``), its length, and how many events and purchases carry it.
    """
    sub = F.col("subsidiary")
    odd = extras.where(sub.isNotNull() & ~sub.isin(KNOWN_SUBSIDIARIES))
    out = odd.groupBy("subsidiary").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("purchase_id").alias("purchases"))
    normal = F.lower(F.trim(sub))
    return out.select(
        "subsidiary",
        normal.alias("normalized"),
        normal.isin(KNOWN_SUBSIDIARIES).alias("fixable"),
        F.length(sub).alias("length"),
        (F.length(sub) > max_length).alias("too_long"),
        "events", "purchases")
