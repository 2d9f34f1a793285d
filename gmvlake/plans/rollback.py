"""Undoing daily runs: return the stored tables to their state after an earlier day.

Only stored tables are read. Versions are written once and closed on read, so taking away those
of later days reopens the ones they had replaced. Delivered versions stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gmvlake.functions.days import parse_day
from gmvlake.plans.storage import (
    MONTHLY_TABLE,
    ROLLBACK,
    SNAPSHOT_TABLE,
    LakePaths,
    layer,
    mark_done,
    read_history,
    refuse_compacted,
)
from gmvlake.sources.schemas import HISTORY_TABLE
from gmvlake.sources.sinks import partition_values, replace_partition


def rollback_to_day(spark: SparkSession, paths: LakePaths, day) -> DataFrame:
    """Withdraw all runs of days after ``day``; returns the history.

    Their history versions, snapshot slices and monthly closes are replaced by empty partitions, and the
    progress log counts them as not done, so ``resume_range`` can run them again. The log is written first: if
    the rollback stops midway, no later copy of the state is used any more, and rolling back again finishes it.
    """
    day = parse_day(day)
    refuse_compacted(spark, paths, day + dt.timedelta(days=1))
    mark_done(spark, paths, ROLLBACK, day)
    for root, column, schema in ((layer(paths, False), "valid_from", HISTORY_TABLE),
                                 (paths.snapshot, "transaction_date", SNAPSHOT_TABLE),
                                 (paths.monthly, "as_of_date", MONTHLY_TABLE)):
        empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != column]))
        for value in sorted(partition_values(spark, root, column)):
            if parse_day(value) > day:
                replace_partition(empty.coalesce(1), root, column, value)
    return read_history(spark, paths)
