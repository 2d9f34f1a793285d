"""Stored tables of the daily job: where they lie, how they are read, and which days are done.

The progress log is append-only. A day counts as done for a step from its last
record on, unless a rollback to an earlier day was recorded since.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.functions.days import parse_day
from gmvlake.functions.hashing import pack_hash, restore_hash, row_hash, strip_hash, unpack_hash
from gmvlake.functions.money import item_gmv_zero_filled
from gmvlake.operators.history import resolve, storage_rows
from gmvlake.sources.schemas import HISTORY_TABLE, STATE_COLUMNS
from gmvlake.sources.sinks import COMPRESSION, by_partition, partition_path, partition_values, read_partitioned

STEPS = ("history", "snapshot", "monthly")

#: Columns that the history is partitioned by.
HISTORY_PARTITIONS = ["delivered", "valid_from"]

#: Progress step that undoes the records of all days after its own.
ROLLBACK = "rollback"

SNAPSHOT_TABLE = T.StructType(
    [f for f in HISTORY_TABLE.fields if f.name in STATE_COLUMNS and f.name != "transaction_date"]
    + [T.StructField("processing_date", T.DateType(), True),
       T.StructField("transaction_date", T.DateType(), True)])

MONTHLY_TABLE = T.StructType([
    T.StructField("reference_month", T.DateType(), True),
    T.StructField("subsidiary", T.StringType(), True),
    T.StructField("monthly_gmv", T.DoubleType(), True),
    T.StructField("purchases", T.LongType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
    T.StructField("as_of_date", T.DateType(), True),
])

STORED_VERSIONS = T.StructType(HISTORY_TABLE.fields + [T.StructField("delivered", T.BooleanType(), True)])

MONTH_VERSIONS = T.StructType(STORED_VERSIONS.fields + [T.StructField("month", T.DateType(), True)])

COMPACTED_DAYS = T.StructType([f for f in STORED_VERSIONS.fields if f.name in ("delivered", "valid_from")])

PROGRESS_TABLE = T.StructType([
    T.StructField("done_at", T.TimestampNTZType(), True),
    T.StructField("day", T.DateType(), True),
    T.StructField("step", T.StringType(), True),
])


@dataclass(frozen=True)
class LakePaths:
    """Where the daily job reads and writes."""

    landing: str
    history: str
    snapshot: str
    monthly: str
    progress: str
    #: Each purchase's latest version; without it every run searches the whole history.
    state: str = ""
    #: Earlier months of the history in few files (see ``compaction``).
    months: str = ""

    @classmethod
    def under(cls, landing: str, root: str) -> "LakePaths":
        root = root.rstrip("/")
        return cls(landing, f"{root}/history", f"{root}/snapshot", f"{root}/monthly_close",
                   f"{root}/progress", f"{root}/current_state")


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_history_table(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Stored versions as written (closing not yet applied)."""
    daily = read_partitioned(spark, paths.history, STORED_VERSIONS)
    return daily.unionByName(read_months(spark, paths).drop("month")) if paths.months else daily


def read_history_since(spark: SparkSession, paths: LakePaths, day: dt.date) -> DataFrame:
    """Stored versions of the days after ``day``, as written, without listing the folders of earlier days."""
    later = F.col("valid_from") > F.lit(day)
    if any(d > day for delivered in (True, False) for d in compacted_days(spark, paths, delivered)):
        return read_history_table(spark, paths).where(later)
    folders = [partition_path(layer(paths, delivered), "valid_from", value) for delivered in (True, False)
               for value in partition_values(spark, layer(paths, delivered), "valid_from") if parse_day(value) > day]
    if not folders:
        return spark.createDataFrame([], STORED_VERSIONS)
    return spark.read.schema(STORED_VERSIONS).option("basePath", paths.history).parquet(*folders).where(later)


def read_months(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Stored versions of the compacted months, with their ``month``."""
    return read_partitioned(spark, f"{paths.months}/versions", MONTH_VERSIONS)


def compacted_days(spark: SparkSession, paths: LakePaths, delivered: bool = False) -> set[dt.date]:
    """Days whose built (or delivered) versions lie in compacted months."""
    if not paths.months:
        return set()
    days = read_partitioned(spark, f"{paths.months}/days", COMPACTED_DAYS)
    return {r[0] for r in days.where(F.col("delivered") == F.lit(delivered)).select("valid_from").collect()}


def read_history(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """The history with valid_to and is_current derived from successors."""
    return resolve(read_history_table(spark, paths))


def read_snapshot(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return read_partitioned(spark, paths.snapshot, SNAPSHOT_TABLE)


def read_monthly(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return read_partitioned(spark, paths.monthly, MONTHLY_TABLE)


def read_progress(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return read_partitioned(spark, paths.progress, PROGRESS_TABLE)


def write_history(versions: DataFrame, paths: LakePaths, created_at: dt.datetime | None = None) -> None:
    """Write a whole history (e.g. a backfill) partitioned by delivered and valid_from."""
    rows = storage_rows(versions, created_at or now())
    _write_versions(dealt_by_day(rows, rehash="_phase" in versions.columns), paths)


def dealt_by_day(rows: DataFrame, rehash: bool = True) -> DataFrame:
    """Stored versions dealt to writer tasks by partition.

    Hashes don't compress and would be a good part of the shuffle, so they are computed after it. With ``rehash`` so is
    the GMV of built versions; without, all hashes that aren't a row's own are kept as they came.
    """
    if not rehash:
        return restore_hash(by_partition(strip_hash(rows), HISTORY_PARTITIONS, ("purchase_id",))).select(rows.columns)
    delivered = F.col("delivered")
    computed = {"hash_diff": row_hash(), "item_gmv": item_gmv_zero_filled("item_quantity", "unit_price")}
    bare = pack_hash(rows.withColumns({c: F.when(delivered, F.col(c)) for c in computed}))
    dealt = unpack_hash(by_partition(bare, HISTORY_PARTITIONS, ("purchase_id",))).select(rows.columns)
    return dealt.withColumns({c: F.when(delivered, F.col(c)).otherwise(value) for c, value in computed.items()})


def _write_versions(dealt: DataFrame, paths: LakePaths) -> None:
    dealt.write.mode("overwrite").partitionBy(*HISTORY_PARTITIONS).parquet(paths.history, compression=COMPRESSION)
    spark = dealt.sparkSession
    if paths.state and partition_values(spark, paths.state, "through"):
        mark_done(spark, paths, "whole history", dt.date.min)


def seed_history(spark: SparkSession, stored: DataFrame, paths: LakePaths) -> None:
    """Install a delivered history as the starting table; copies of a version are stored once."""
    rows = strip_hash(storage_rows(stored, now())).dropDuplicates(["purchase_id", "valid_from"]).withColumn("delivered", F.lit(True))
    _write_versions(restore_hash(by_partition(rows, HISTORY_PARTITIONS, ("purchase_id",))), paths)


def layer(paths: LakePaths, delivered: bool) -> str:
    """Folder of the delivered or of the built versions."""
    return partition_path(paths.history, "delivered", str(delivered).lower())


def stored_days(spark: SparkSession, paths: LakePaths, delivered: bool) -> list[dt.date]:
    """Days with a ``valid_from`` partition, ascending; that of a day without versions is empty."""
    daily = {dt.date.fromisoformat(v) for v in partition_values(spark, layer(paths, delivered), "valid_from")}
    return sorted(daily | compacted_days(spark, paths, delivered))


def versions_of(spark: SparkSession, paths: LakePaths, day: dt.date, delivered: bool) -> DataFrame:
    """Versions stored for one day, read from its folder (and its month if that is compacted)."""
    schema = T.StructType([f for f in HISTORY_TABLE.fields if f.name != "valid_from"])
    found = (read_partitioned(spark, partition_path(layer(paths, delivered), "valid_from", day), schema)
             .withColumns({"valid_from": F.lit(day), "delivered": F.lit(delivered)}))
    if day not in compacted_days(spark, paths, delivered):
        return found
    month = read_months(spark, paths).where((F.col("month") == F.lit(day.replace(day=1))) & (F.col("valid_from") == F.lit(day))
                                            & (F.col("delivered") == F.lit(delivered)))
    return found.unionByName(month.drop("month"))


def latest_stored_day(spark: SparkSession, paths: LakePaths) -> dt.date | None:
    """Greatest valid_from that a stored version has, found from the latest partitions."""
    latest = max(stored_days(spark, paths, True), default=None)
    for day in reversed(stored_days(spark, paths, False)):
        if latest is not None and day <= latest:
            break
        if not versions_of(spark, paths, day, False).isEmpty():
            return day
    return latest


def mark_done(spark: SparkSession, paths: LakePaths, step: str, day) -> None:
    """Record that ``step`` finished for ``day``."""
    mark_done_days(spark, paths, step, [day])


def mark_done_days(spark: SparkSession, paths: LakePaths, step: str, days: list) -> None:
    """Record that ``step`` finished for each of ``days``: one appended file.

    The progress log is append-only; recording a day twice is harmless.
    """
    stamp = now()
    rows = spark.createDataFrame([(stamp, parse_day(d)) for d in days], "done_at timestamp_ntz, day date")
    rows.coalesce(1).write.mode("append").parquet(partition_path(paths.progress, "step", step))


def last_done(spark: SparkSession, paths: LakePaths) -> dict[str, dict[dt.date, dt.datetime]]:
    """When each step was last recorded as done, per day; records undone by a rollback don't count."""
    done: dict[str, dict[dt.date, dt.datetime]] = {step: {} for step in (*STEPS, ROLLBACK)}
    for row in read_progress(spark, paths).groupBy("step", "day").agg(F.max("done_at").alias("at")).collect():
        done.setdefault(row["step"], {})[row["day"]] = row["at"]
    undone = done.pop(ROLLBACK)
    return {step: {day: at for day, at in days.items() if not any(day > to and at <= when for to, when in undone.items())}
            for step, days in done.items()}


def done_days(spark: SparkSession, paths: LakePaths, step: str) -> set[dt.date]:
    """Days recorded as done for ``step``."""
    return set(last_done(spark, paths).get(step, ()))


def refuse_compacted(spark: SparkSession, paths: LakePaths, start: dt.date) -> None:
    """Raise ValueError if versions from ``start`` on lie in compacted months, which are never rewritten."""
    last = max(compacted_days(spark, paths), default=None)
    if last is not None and last >= start:
        raise ValueError(f"days up to {last} are compacted; use the tables from before the compaction to change them")
