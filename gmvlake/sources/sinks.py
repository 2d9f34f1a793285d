"""Writers for day-partitioned Parquet tables.

Tables are partitioned by a date column (``valid_from``, ``transaction_date``
or ``as_of_date``). A run for day D replaces only D's folder, so reruns add
no duplicates and other days are never touched. Plain Parquet has no atomic
commit: one writer per table is assumed and a crashed day is recovered by
rerunning it.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gmvlake.functions.days import parse_day
from gmvlake.sources.readers import read_parquet_or_empty


#: Codec of stored tables. Hashes and ids are hex and decimal text, which faster codecs leave nearly as long as it is.
COMPRESSION = "zstd"


def partition_path(root: str, column: str, value) -> str:
    """Folder of one partition value."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = parse_day(value).isoformat()
    return f"{root.rstrip('/')}/{column}={value}"


def by_partition(df: DataFrame, columns: list[str], sort_within: tuple[str, ...] = ()) -> DataFrame:
    """Rows dealt to writer tasks by ``columns`` and sorted.

    A small partition is written by one task. Adaptive execution splits a
    large one over several, each with about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. ``sort_within`` orders rows
    inside each file (after the partition columns) so readers can skip row groups.
    """
    return df.hint("rebalance", *columns).sortWithinPartitions(*columns, *sort_within)


def write_partitioned(df: DataFrame, root: str, columns: list[str], mode: str = "overwrite",
                      sort_within: tuple[str, ...] = ()) -> None:
    """Write a whole table partitioned by ``columns``, large partitions as several files."""
    by_partition(df, columns, sort_within).write.mode(mode).partitionBy(*columns).parquet(root, compression=COMPRESSION)


def replace_partitions(df: DataFrame, root: str, columns: list[str]) -> None:
    """Replace exactly the partitions present in ``df``, leave the rest.

    Uses dynamic partition overwrite, so an empty ``df`` changes nothing.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns)
       .parquet(root, compression=COMPRESSION))


def replace_partition(df: DataFrame, root: str, column: str, value) -> None:
    """Replace one partition's rows; an empty ``df`` leaves it empty.

    ``df`` must not carry ``column``; the value comes from the folder name.
    """
    df.write.mode("overwrite").parquet(partition_path(root, column, value), compression=COMPRESSION)


def write_if_nonempty(df: DataFrame, root: str, column: str, value) -> bool:
    """As ``replace_partition``, but an empty batch keeps the stored rows.

    Returns whether anything was written.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            return False
        replace_partition(df, root, column, value)
        return True
    finally:
        df.unpersist()


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A partitioned table with declared types; a missing table is empty."""
    return read_parquet_or_empty(spark, root, schema, infer=False)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def partition_files(spark: SparkSession, root: str, column: str) -> dict[str, set[str]]:
    """Names of the data files under ``root`` by the value of ``column`` that their folder stands for.

    Reads folder listings only, not the files. They are made and handed over in one
    piece, as a call for each of many folders takes longer than listing them.
    """
    jvm = spark.sparkContext._jvm
    path, util = jvm.org.apache.hadoop.fs.Path(root), jvm.org.apache.hadoop.fs.FileUtil
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    files = util.stat2Paths(fs.listStatus(util.stat2Paths(fs.listStatus(path))))
    objects = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(files))
    jvm.java.lang.System.arraycopy(files, 0, objects, 0, len(files))
    listed = jvm.java.util.Arrays.toString(objects)
    found: dict[str, set[str]] = {}
    for value, name in re.findall(rf"/{re.escape(column)}=([^/]*)/([^/]*?\.parquet)(?=, |\]$)", listed):
        found.setdefault(value, set()).add(name)
    return found


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column`` that have a folder holding data under ``root``."""
    return list(partition_files(spark, root, column))
