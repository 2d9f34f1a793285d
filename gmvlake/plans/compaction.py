"""Rewriting a history of many small day partitions into few files per month.

The compacted months are a new table beside the old one. It is checked row for row
before its paths are returned, and the old files are never touched: whoever runs the daily jobs
switches to the new paths and removes the old folder when no reader needs it any more. A stop midway leaves the
old table in use. Later daily runs write their day partitions next to the months.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvlake.functions.days import reference_month
from gmvlake.functions.hashing import restore_hash, strip_hash
from gmvlake.functions.money import exact_sum
from gmvlake.plans.storage import STORED_VERSIONS, LakePaths, read_history_table, read_months
from gmvlake.sources.sinks import COMPRESSION, read_partitioned

#: Bytes that a file should have at most.
TARGET_BYTES = 128 << 20


def _with_files(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """All stored versions with their month, and the path and size of the file each lies in."""
    tables = [read_partitioned(spark, paths.history, STORED_VERSIONS)]
    if paths.months:
        tables.append(read_months(spark, paths).drop("month"))
    rows = [t.select("*", reference_month("valid_from").alias("month"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
            for t in tables if t.inputFiles()]
    if not rows:
        raise ValueError(f"there is no history at {paths.history}")
    return reduce(DataFrame.unionByName, rows)


def _fingerprint(versions: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, which no order of rows changes."""
    return tuple(versions.agg(F.count("*"), F.sum(F.xxhash64(*STORED_VERSIONS.fieldNames()).cast("decimal(38,0)"))).first())


def one_task_per_file(rows: DataFrame, files: dict[dt.date, int]) -> DataFrame:
    """Rows dealt by purchase over as many tasks as their ``month`` is to have ``files``.

    By a hash of month and file, some tasks would get several files and others none.
    """
    ends = list(accumulate(files.values()))
    numbered = rows.sparkSession.createDataFrame(
        [(month, n, end - n) for (month, n), end in zip(files.items(), ends)], "month date, files int, first int")
    task = (F.col("first") + F.pmod(F.xxhash64("purchase_id"), "files")).cast("int")
    return rows.join(F.broadcast(numbered), "month").repartitionById(ends[-1], task).drop("files", "first")


def compact_history(spark: SparkSession, paths: LakePaths, root: str, target_bytes: int = TARGET_BYTES) -> LakePaths:
    """Write the history to a new folder ``root`` with as few files per month as ``target_bytes`` allows.

    Returns the paths to go on with. A month's rows are dealt over its files by purchase. Raises RuntimeError
    if the new table doesn't hold the same rows. Compacted days can't be run again, rebuilt or rolled back.
    """
    compacted = replace(paths, history=f"{root.rstrip('/')}/history", months=f"{root.rstrip('/')}/months")
    stored = _with_files(spark, paths)  # one listing of the many folders for all that follows
    sizes = stored.groupBy("month", "file").agg(F.max("bytes").alias("bytes")).groupBy("month").agg(
        F.ceil(F.sum("bytes") / target_bytes).cast("int").alias("files")).collect()  # one row a month
    dealt = restore_hash(one_task_per_file(strip_hash(stored.drop("file", "bytes")), {s.month: s.files for s in sizes}))
    (dealt.sortWithinPartitions("month", "purchase_id", "valid_from")
     .write.partitionBy("month").parquet(f"{compacted.months}/versions", compression=COMPRESSION))
    read_months(spark, compacted).select("delivered", "valid_from").distinct().coalesce(1).write.parquet(f"{compacted.months}/days")
    before, after = _fingerprint(stored), _fingerprint(read_history_table(spark, compacted))
    if before != after:
        raise RuntimeError(f"the compacted history holds other rows than the stored one: {after[0]} of {before[0]}")
    return compacted


def compaction_report(spark: SparkSession, before: LakePaths, after: LakePaths) -> DataFrame:
    """Per month: days, versions and GMV as stored now, and the number of files before and after."""
    files = _with_files(spark, before).groupBy("month").agg(F.countDistinct("file").alias("files_before"))
    return (_with_files(spark, after).groupBy("month").agg(
        F.countDistinct("valid_from").alias("days"), F.count("*").alias("versions"), F.coalesce(exact_sum("item_gmv"), F.lit(0.0)).alias("gmv"),
        F.countDistinct("file").alias("files_after")).join(files, "month")
        .select("month", "days", "versions", "gmv", "files_before", "files_after"))
