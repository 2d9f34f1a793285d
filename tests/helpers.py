"""Small builders for hand-made change logs used by the tests.

The 13 sample events are a published example; everything else is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from gmvlake.sources.readers import conform
from gmvlake.sources.schemas import EXTRA_LOG, ITEM_LOG, PURCHASE_LOG, STORED_HISTORY


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def purchases(spark, rows):
    """rows: (transaction_datetime, purchase_id, buyer_id, producer_id, status, extra dict)."""
    out = []
    for t, pid, buyer, producer, status, *more in rows:
        extra = more[0] if more else {}
        out.append((pid, buyer, producer, extra.get("product_id"), extra.get("prod_item_id"),
                    extra.get("release_date"), extra.get("order_date"), ts(t) if t else None, status,
                    extra.get("transaction_date", t[:10] if t else None)))
    return spark.createDataFrame(out, PURCHASE_LOG)


def items(spark, rows):
    """rows: (transaction_datetime, purchase_id, product_id, quantity, price, extra dict)."""
    out = []
    for t, pid, product, qty, price, *more in rows:
        extra = more[0] if more else {}
        out.append((pid, product, extra.get("prod_item_id"), qty, price, ts(t) if t else None,
                    extra.get("transaction_date", t[:10] if t else None)))
    return spark.createDataFrame(out, ITEM_LOG)


def extras(spark, rows):
    """rows: (transaction_datetime, purchase_id, subsidiary, extra dict)."""
    out = []
    for t, pid, sub, *more in rows:
        extra = more[0] if more else {}
        out.append((pid, sub, ts(t) if t else None, extra.get("transaction_date", t[:10] if t else None)))
    return spark.createDataFrame(out, EXTRA_LOG)


def empty_history(spark):
    return spark.createDataFrame([], STORED_HISTORY)


def sample_logs(spark):
    """A small published sample: 13 events for purchases 55, 56 and 69."""
    p = purchases(spark, [
        ("2023-01-20 22:00:00", "55", "15947", "852852", None),
        ("2023-01-26 00:01:00", "56", "36798", "963963", None),
        ("2023-02-05 10:00:00", "55", "160001", "852852", None),
        ("2023-02-26 03:00:00", "69", "160001", "96967", None),
    ])
    i = items(spark, [
        ("2023-01-20 22:02:00", "55", "696969", 10, 50.0),
        ("2023-01-24 22:02:00", "55", "696969", 10, 60.0),
        ("2023-01-25 23:59:59", "56", "808080", 120, 2400.0),
        ("2023-02-26 03:00:00", "69", "373737", 2, 2000.0),
        ("2023-07-12 09:00:00", "55", "696969", 10, 55.0),
    ])
    e = extras(spark, [
        ("2023-01-23 00:05:00", "55", "nacional"),
        ("2023-01-25 23:59:59", "56", "internacional"),
        ("2023-02-28 01:10:00", "69", "nacional"),
        ("2023-03-12 07:00:00", "55", "internacional"),
    ])
    return conform(p, PURCHASE_LOG), conform(i, ITEM_LOG), conform(e, EXTRA_LOG)
