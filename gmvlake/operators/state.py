"""Purchase state from the change logs, treating the events as one batch.

The three logs describe different parts of a purchase: the purchase log its
buyer, producer, status and dates; the item log its product, quantity and
unit price; the extra-info log its subsidiary. ``prod_item_id`` appears in
both the purchase and the item log. State keeps one row per ``purchase_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.functions.days import landing_day, landing_string_upper_bound, parse_day
from gmvlake.functions.money import item_gmv, item_gmv_zero_filled
from gmvlake.operators.latest import latest_per_key, tagged_winners
from gmvlake.sources.schemas import EXTRA_LOG, ITEM_LOG, PURCHASE_LOG

PURCHASE_TIES = PURCHASE_LOG.fieldNames()
ITEM_TIES = ITEM_LOG.fieldNames()
EXTRA_TIES = EXTRA_LOG.fieldNames()

# Attributes each log contributes to a purchase's state.
PURCHASE_PAYLOAD = ["buyer_id", "producer_id", "prod_item_id", "purchase_status",
                    "release_date", "order_date", "transaction_date"]
ITEM_PAYLOAD = ["prod_item_id", "product_id", "item_quantity", "purchase_value", "transaction_date"]
EXTRA_PAYLOAD = ["subsidiary", "transaction_date"]


def placeable(events: DataFrame) -> DataFrame:
    """Events with a purchase id and an event time."""
    return events.where(F.col("purchase_id").isNotNull() & F.col("transaction_datetime").isNotNull())


def usable_events(events: DataFrame, end: dt.date | None = None,
                  start: dt.date | None = None) -> DataFrame:
    """Placeable events with a valid landing ``day``, optionally bounded.

    The bounds are also applied to the raw ``transaction_date`` string,
    which is implied by the day bound and lets Parquet skip row groups.
    """
    out = placeable(events)
    if end is not None:
        end = parse_day(end)
        out = out.where(F.col("transaction_date") < F.lit(landing_string_upper_bound(end)))
    if start is not None:
        start = parse_day(start)
        out = out.where(F.col("transaction_date") >= F.lit(start.isoformat()))
    out = out.withColumn("day", landing_day("transaction_date")).where(F.col("day").isNotNull())
    if end is not None:
        out = out.where(F.col("day") <= F.lit(end))
    if start is not None:
        out = out.where(F.col("day") >= F.lit(start))
    return out


def _bounded(events: DataFrame, day) -> DataFrame:
    """Placeable events, restricted to landing days on or before ``day`` if given."""
    if day is None:
        return placeable(events)
    return usable_events(events, end=parse_day(day)).drop("day")


def latest_purchase_state(purchases: DataFrame, day=None) -> DataFrame:
    """Latest purchase-log event per purchase, whole row from one event."""
    state = latest_per_key(_bounded(purchases, day), ["purchase_id"], PURCHASE_TIES,
                           ["buyer_id", "producer_id", "prod_item_id", "order_date",
                            "release_date", "purchase_status", "transaction_date"])
    return state.withColumn("transaction_date", landing_day("transaction_date"))


def latest_item_state(items: DataFrame, day=None) -> DataFrame:
    """Latest item per purchase; a later item replaces an earlier one."""
    state = latest_per_key(_bounded(items, day), ["purchase_id"], ITEM_TIES,
                           ["prod_item_id", "product_id", "item_quantity", "purchase_value",
                            "transaction_date"])
    return state.select("purchase_id", "prod_item_id", "product_id", "item_quantity",
                        F.col("purchase_value").alias("unit_price"),
                        landing_day("transaction_date").alias("transaction_date"))


def latest_extra_state(extras: DataFrame, day=None) -> DataFrame:
    """Latest subsidiary per purchase, as stored (no trimming or case change)."""
    state = latest_per_key(_bounded(extras, day), ["purchase_id"], EXTRA_TIES,
                           ["subsidiary", "transaction_date"])
    return state.withColumn("transaction_date", landing_day("transaction_date"))


def _source_winners(purchases: DataFrame, items: DataFrame, extras: DataFrame, day=None) -> DataFrame:
    """Winning event of each log per purchase, one aggregation for all three."""
    return tagged_winners({
        "p": (_bounded(purchases, day), PURCHASE_TIES, PURCHASE_PAYLOAD),
        "i": (_bounded(items, day), ITEM_TIES, ITEM_PAYLOAD),
        "e": (_bounded(extras, day), EXTRA_TIES, EXTRA_PAYLOAD),
    }, ["purchase_id"])


def purchase_state_full(purchases: DataFrame, items: DataFrame, extras: DataFrame,
                        day=None) -> DataFrame:
    """One state row per purchase seen in any log.

    Sources resolve in purchase, item, extra order: ``prod_item_id`` is the
    purchase log's, else the item log's; ``transaction_date`` is the
    purchase winner's day, else the item's, else the extra's. Attributes
    of a missing source are NULL. GMV reads NULL quantity or price as 0.
    """
    w = _source_winners(purchases, items, extras, day)
    return w.select(
        "purchase_id",
        F.coalesce(landing_day("p.transaction_date"), landing_day("i.transaction_date"),
                   landing_day("e.transaction_date")).alias("transaction_date"),
        F.col("p.buyer_id").alias("buyer_id"),
        F.col("p.producer_id").alias("producer_id"),
        F.coalesce(F.col("p.prod_item_id"), F.col("i.prod_item_id")).alias("prod_item_id"),
        F.col("i.product_id").alias("product_id"),
        F.col("e.subsidiary").alias("subsidiary"),
        F.col("p.purchase_status").alias("purchase_status"),
        F.col("p.release_date").alias("release_date"),
        F.col("p.order_date").alias("order_date"),
        F.col("i.item_quantity").alias("item_quantity"),
        F.col("i.purchase_value").alias("unit_price"),
        item_gmv_zero_filled("i.item_quantity", "i.purchase_value").alias("item_gmv"),
    )


def snapshot_as_of(purchases: DataFrame, items: DataFrame, extras: DataFrame, day) -> DataFrame:
    """State of every purchase known on ``day``, in the older snapshot form.

    Only purchases with a purchase event up to ``day`` appear (items or
    extras alone are not enough); each row carries ``transaction_date`` =
    ``day`` and GMV is NULL when quantity, price or the item is missing.
    """
    day = parse_day(day)
    w = _source_winners(purchases, items, extras, day).where(F.col("p").isNotNull())
    return w.select(
        F.lit(day).alias("transaction_date"),
        "purchase_id",
        F.col("p.buyer_id").alias("buyer_id"),
        F.col("p.producer_id").alias("producer_id"),
        F.col("i.product_id").alias("product_id"),
        F.col("e.subsidiary").alias("subsidiary"),
        F.col("i.item_quantity").alias("item_quantity"),
        F.col("i.purchase_value").alias("unit_price"),
        item_gmv("i.item_quantity", "i.purchase_value").alias("item_gmv"),
    )
