"""Each purchase's latest version, stored beside the history.

The state table is a copy of all latest versions as of some day (``through=DAY``). The
versions of later days are in the history's own day partitions, so every daily run brings
the state forward by writing its day, and a reader takes the copy and these partitions
instead of the whole history. Once ``FOLD_DAYS`` have passed, the next run writes a new copy
from the last one and the days since.

A copy is used only if no day it covers has changed since it was written: reruns, rebuilds and
rollbacks leave a record in the progress log. Without a usable copy the
history is read, and the next daily run fills the table again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvlake.functions.days import parse_day
from gmvlake.operators.history import deciding_versions, latest_versions
from gmvlake.plans.storage import STORED_VERSIONS, LakePaths, last_done, mark_done, read_history_since, read_history_table
from gmvlake.sources.schemas import HISTORY_COLUMNS
from gmvlake.sources.sinks import partition_path, partition_values, read_partitioned, replace_partition

#: Days of changes after which a new copy is written.
FOLD_DAYS = 30


def usable_copy(spark: SparkSession, paths: LakePaths, day: dt.date) -> dt.date | None:
    """The latest day up to ``day`` with a copy that the history still agrees with."""
    copies = [dt.date.fromisoformat(v) for v in partition_values(spark, paths.state, "through")] if paths.state else []
    if not copies:
        return None
    done = last_done(spark, paths)
    written = done.get("state", {})
    rewritten = max(done.get("whole history", {}).values(), default=dt.datetime.min)
    for copy in sorted((c for c in copies if c <= day and c in written), reverse=True):
        changed = max((at for d, at in done["history"].items() if d <= copy), default=dt.datetime.min)
        if written[copy] > max(changed, rewritten):
            return copy
    return None


def deciding_rows(spark: SparkSession, paths: LakePaths, day: dt.date) -> DataFrame:
    """Stored versions that hold the latest one of every purchase, for ``day`` and any day after it.

    The rows have the stored form, so callers restrict them by day and pick the latest
    as they would from the whole history. Versions replaced before ``day`` may be missing.
    """
    copy = usable_copy(spark, paths, day)
    if copy is None:
        return read_history_table(spark, paths)
    stored = read_partitioned(spark, partition_path(paths.state, "through", copy), STORED_VERSIONS)
    return stored.unionByName(read_history_since(spark, paths, copy))


def keep_state(spark: SparkSession, paths: LakePaths, day) -> None:
    """Write a copy of the state as of ``day`` if there is none from the last ``FOLD_DAYS``."""
    day = parse_day(day)
    if not paths.state:
        return
    copy = usable_copy(spark, paths, day)
    if copy is not None and (day - copy).days < FOLD_DAYS:
        return
    rows = deciding_versions(deciding_rows(spark, paths, day).where(F.col("valid_from") <= F.lit(day)))
    replace_partition(rows.sortWithinPartitions("purchase_id"), paths.state, "through", day)
    mark_done(spark, paths, "state", day)


def read_current_state(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """The latest version of every purchase, open or closed, in the history's columns."""
    latest = latest_versions(deciding_rows(spark, paths, dt.date.max))
    return latest.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)
