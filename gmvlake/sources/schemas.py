"""Declared schemas of the change logs, the history and the serving tables.

Every column is nullable: the logs are delivered as-is and conformed at read
time. Timestamps carry no time zone, so they are ``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_I = T.IntegerType()
_DBL = T.DoubleType()
_L = T.LongType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PURCHASE_LOG = _struct(
    ("purchase_id", _S),
    ("buyer_id", _S),
    ("producer_id", _S),
    ("product_id", _S),
    ("prod_item_id", _S),
    ("release_date", _TS),
    ("order_date", _TS),
    ("transaction_datetime", _TS),
    ("purchase_status", _S),
    ("transaction_date", _S),
)

ITEM_LOG = _struct(
    ("purchase_id", _S),
    ("product_id", _S),
    ("prod_item_id", _S),
    ("item_quantity", _I),
    ("purchase_value", _DBL),
    ("transaction_datetime", _TS),
    ("transaction_date", _S),
)

EXTRA_LOG = _struct(
    ("purchase_id", _S),
    ("subsidiary", _S),
    ("transaction_datetime", _TS),
    ("transaction_date", _S),
)

# Logical name of each log -> (table name in a lake folder, declared schema).
LOGS: dict[str, tuple[str, T.StructType]] = {
    "purchase": ("purchase_events", PURCHASE_LOG),
    "item": ("product_item_events", ITEM_LOG),
    "extra": ("extra_info_events", EXTRA_LOG),
}

# Stored type-2 history as delivered by the earlier system.
STORED_HISTORY = _struct(
    ("purchase_id", _S),
    ("transaction_date", _D),
    ("processing_date", _D),
    ("buyer_id", _S),
    ("producer_id", _S),
    ("prod_item_id", _S),
    ("product_id", _S),
    ("subsidiary", _S),
    ("purchase_status", _S),
    ("release_date", _TS),
    ("order_date", _TS),
    ("item_quantity", _I),
    ("unit_price", _DBL),
    ("item_gmv", _DBL),
    ("hash_diff", _S),
    ("valid_from", _D),
    ("valid_to", _D),
    ("is_current", _B),
    ("created_at", _TS),
)

# Purchase attributes carried by a state row, in output order.
STATE_ATTRIBUTES = [
    "buyer_id",
    "producer_id",
    "prod_item_id",
    "product_id",
    "subsidiary",
    "purchase_status",
    "release_date",
    "order_date",
    "item_quantity",
    "unit_price",
    "item_gmv",
]

# Columns of a history produced by this library, in output order.
HISTORY_COLUMNS = [
    "purchase_id",
    "valid_from",
    "valid_to",
    "is_current",
    "transaction_date",
    *STATE_ATTRIBUTES,
    "hash_diff",
]

# Columns of one purchase's state (no validity interval).
STATE_COLUMNS = ["purchase_id", "transaction_date", *STATE_ATTRIBUTES]

# History as this library stores it: versions partitioned by valid_from.
# ``valid_to`` is kept only where a delivered history closed a version with
# no successor; everything else is derived on read from the next version.
HISTORY_TABLE = _struct(
    ("purchase_id", _S),
    ("transaction_date", _D),
    ("buyer_id", _S),
    ("producer_id", _S),
    ("prod_item_id", _S),
    ("product_id", _S),
    ("subsidiary", _S),
    ("purchase_status", _S),
    ("release_date", _TS),
    ("order_date", _TS),
    ("item_quantity", _I),
    ("unit_price", _DBL),
    ("item_gmv", _DBL),
    ("hash_diff", _S),
    ("valid_to", _D),
    ("created_at", _TS),
    ("valid_from", _D),
)

PURCHASE_RANKING = _struct(
    ("purchase_id", _L),
    ("buyer_id", _L),
    ("producer_id", _L),
    ("prod_item_id", _L),
    ("prod_item_partition", _I),
    ("order_date", _TS),
    ("release_date", _TS),
)

PRODUCT_ITEM_RANKING = _struct(
    ("prod_item_id", _L),
    ("prod_item_partition", _I),
    ("product_id", _L),
    ("item_quantity", _I),
    ("purchase_value", T.DecimalType(18, 2)),
)

FACT_PURCHASE = _struct(
    ("purchase_id", _L),
    ("subsidiary", _S),
    ("item_quantity", _I),
    ("unit_price", T.DecimalType(18, 2)),
    ("item_gmv", T.DecimalType(18, 2)),
    ("transaction_date", _D),
)
