"""Pick one winning event per key from a change log.

The winner of a group is the event with the greatest ``transaction_datetime``;
ties go to the row that is greatest column by column as text, with NULL
lowest. All columns come from that one event, NULL included.

This is a plain ``max`` over a struct whose leading fields are the ordering
keys and whose last field carries the row, so it is an ordinary aggregation:
Spark combines partial winners on the map side before the shuffle. A hot key
with a third of all rows is reduced to one row per map task and never lands
whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLUMN = "transaction_datetime"

# Types whose values come back unchanged from what ties compare.
_KEPT_BY_TIES = (T.StringType(), T.TimestampNTZType(), T.IntegerType(), T.DoubleType())


def _deciding(tie_columns: list[str], keys: list[str]) -> list[str]:
    """Tie columns that can differ between events of one key and time."""
    return [c for c in tie_columns if c != ORDER_COLUMN and c not in keys]


def _tie(df: DataFrame, column: str) -> Column:
    """A column as ties compare it. Times without a zone order as their text does up to the year 9999, and are shorter."""
    value = F.col(column)
    return value if df.schema[column].dataType == T.TimestampNTZType() else value.cast("string")


def winner_struct(df: DataFrame, tie_columns: list[str], payload: list[str]) -> Column:
    """Struct that orders the events of ``df`` as the winner rule does and carries ``payload``."""
    fields = [F.col(ORDER_COLUMN).alias("o")]
    fields += [_tie(df, c).alias(f"t_{c}") for c in tie_columns]
    if payload:
        fields.append(F.struct(*[F.col(c) for c in payload]).alias("row"))
    return F.struct(*fields)


def _carried(df: DataFrame, ties: list[str], payload: list[str]) -> list[str]:
    """Payload columns that a winner struct needs besides its ties, whose values go through the shuffle once."""
    return [c for c in payload if c not in ties or df.schema[c].dataType not in _KEPT_BY_TIES]


def _payload(df: DataFrame, winner: str, ties: list[str], payload: list[str]) -> list[Column]:
    """The payload columns of a winner struct."""
    carried = _carried(df, ties, payload)
    return [F.col(f"{winner}.row.{c}" if c in carried else f"{winner}.t_{c}").cast(df.schema[c].dataType).alias(c) for c in payload]


def latest_per_key(df: DataFrame, keys: list[str], tie_columns: list[str],
                   payload: list[str]) -> DataFrame:
    """One row per key: ``keys`` plus the winning event's ``payload`` columns."""
    ties = _deciding(tie_columns, keys)
    winners = df.groupBy(*keys).agg(F.max(winner_struct(df, ties, _carried(df, ties, payload))).alias("w"))
    return winners.select(*keys, *_payload(df, "w", ties, payload))


def tagged_winners(sources: dict[str, tuple[DataFrame, list[str], list[str]]],
                   keys: list[str]) -> DataFrame:
    """Winners of several logs per key in one aggregation.

    ``sources`` maps a tag to (events, tie columns, payload). Each tag becomes
    a struct column holding the winning payload, or NULL when that log has no
    event for the key.
    """
    winners = comparable_winners({tag: (df, ties, _carried(df, _deciding(ties, keys), payload))
                                  for tag, (df, ties, payload) in sources.items()}, keys)
    return winners.select(*keys, *[
        F.when(F.col(tag).isNotNull(), F.struct(*_payload(df, tag, _deciding(ties, keys), payload))).alias(tag)
        for tag, (df, ties, payload) in sources.items()])


def comparable_winners(sources: dict[str, tuple[DataFrame, list[str], list[str]]],
                       keys: list[str]) -> DataFrame:
    """As ``tagged_winners``, with each payload as ``row`` of a struct that orders winners.

    The logs are unioned and aggregated together, so all of them go through a
    single shuffle on ``keys`` instead of one shuffle per log plus outer joins.
    """
    parts = []
    for tag, (df, ties, payload) in sources.items():
        parts.append(df.select(*keys, winner_struct(df, _deciding(ties, keys), payload).alias(tag)))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return union.groupBy(*keys).agg(*[F.max(tag).alias(tag) for tag in sources])
