"""Intermediate tables: written once, read back with a short lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.session import fresh_folder

#: Rows up to which a table of a few narrow columns may be broadcast.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint area and read back.

    Later steps, and tasks repeated after a lost executor, read the files
    instead of computing ``df`` again.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows.

    ``df`` should be a stored table, so that counting reads file footers only.
    Larger tables are returned as they are and join by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df
