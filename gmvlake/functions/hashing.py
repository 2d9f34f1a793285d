"""Change-detection hash of a purchase's tracked attributes.

The hash is the lowercase SHA-256 hex digest of the tracked values rendered
as text, NULL as the empty string, joined by ``||`` without escaping. The
rendering is fixed so the same values always give the same digest:
timestamps as ``yyyy-MM-dd HH:mm:ss``, integers in decimal, money as
``decimal(18,2)`` with two places. Because the separator is not escaped and
NULL renders like an empty string, distinct rows can collide (for example an
empty string and NULL); change detection compares values, and the hash is
kept for readers that compare digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "||"

# Tracked attributes in hash order.
TRACKED = [
    "prod_item_id",
    "order_date",
    "release_date",
    "purchase_status",
    "buyer_id",
    "producer_id",
    "product_id",
    "subsidiary",
    "item_quantity",
    "unit_price",
]

_TIMESTAMPS = {"order_date", "release_date"}
_INTEGERS = {"item_quantity"}
_MONEY = {"unit_price"}


def render(name: str, column: Column | None = None) -> Column:
    """Text form of one tracked value, NULL kept as NULL."""
    c = F.col(name) if column is None else column
    if name in _TIMESTAMPS:
        # A cast keeps zone-free times as they are; formatting would move those that the session's zone skips.
        return F.substring(c.cast("string"), 1, 19)
    if name in _INTEGERS:
        return c.cast("string")
    if name in _MONEY:
        return c.cast("decimal(18,2)").cast("string")
    return c.cast("string")


def row_hash(columns: dict[str, Column] | None = None, names: list[str] = TRACKED) -> Column:
    """SHA-256 hex of the rendered values of ``names``.

    ``columns`` maps a name to the expression holding its value; by default
    each name is read from the column of the same name.
    """
    columns = columns or {}
    parts = [F.coalesce(render(n, columns.get(n)), F.lit("")) for n in names]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def pack_hash(rows: DataFrame) -> DataFrame:
    """``hash_diff`` as bytes in ``_packed`` where it is lowercase hex: half as much to shuffle."""
    packed = F.unhex("hash_diff")
    fits = F.lower(F.hex(packed)).eqNullSafe(F.col("hash_diff"))
    return rows.withColumns({"_packed": F.when(fits, packed), "hash_diff": F.when(~fits, F.col("hash_diff"))})


def unpack_hash(rows: DataFrame) -> DataFrame:
    """The rows that ``pack_hash`` was given."""
    return rows.withColumn("hash_diff", F.coalesce(F.lower(F.hex("_packed")), "hash_diff")).drop("_packed")


def strip_hash(rows: DataFrame) -> DataFrame:
    """As ``pack_hash``, and ``hash_diff`` is left out where it is the hash of the row's own values (``_own``)."""
    own = F.col("hash_diff").eqNullSafe(row_hash())
    return pack_hash(rows.withColumns({"_own": own, "hash_diff": F.when(~own, F.col("hash_diff"))}))


def restore_hash(rows: DataFrame) -> DataFrame:
    """The rows that ``strip_hash`` was given; their tracked values must be as they were."""
    return unpack_hash(rows).withColumn("hash_diff", F.when(F.col("_own"), row_hash()).otherwise(F.col("hash_diff"))).drop("_own")
