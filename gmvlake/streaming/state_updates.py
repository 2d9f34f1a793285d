"""Keep the purchase history current from a stream of landed days.

The landing job publishes a marker (a row holding the day) once a day's
three log folders are complete. A Structured Streaming query reads the
markers; each micro-batch therefore holds whole days, and ``foreachBatch``
merges those days' events into the history with the set-wise rebuild: the
state open on the batch's first day seeds it and every version from that
day on is recomputed from the landed days. Progress is checkpointed by the
streaming query, and a batch replayed after a restart recomputes the same
partitions from the same inputs, so it changes nothing. A batch that
arrives out of order (an earlier day after later ones) re-applies the later
days already merged, so the result does not depend on arrival order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gmvlake.operators.reports import daily_approved_gmv
from gmvlake.plans.pipeline import rebuild_history_from
from gmvlake.plans.storage import LakePaths, done_days, mark_done_days, read_history
from gmvlake.sources.readers import read_landed_days

MARKER_SCHEMA = "day date"


def publish_landed_days(spark: SparkSession, markers_root: str, days: list[dt.date]) -> None:
    """Append one marker file announcing that ``days`` are fully landed."""
    spark.createDataFrame([(d,) for d in days], MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(markers_root)


def merged_days(spark: SparkSession, paths: LakePaths) -> set[dt.date]:
    """Landing days already merged into the history."""
    return done_days(spark, paths, "history")


def merge_landed_days(spark: SparkSession, paths: LakePaths, days: list[dt.date]) -> None:
    """Merge whole landed days into the history, in any order, idempotently."""
    if not days:
        return
    start = min(days)
    replay = sorted({d for d in merged_days(spark, paths) if d >= start} | set(days))
    p, i, e = (read_landed_days(spark, paths.landing, log, replay).drop("day")
               for log in ("purchase", "item", "extra"))
    rebuild_history_from(spark, paths, start, p, i, e)
    mark_done_days(spark, paths, "history", days)


def _batch_days(batch: DataFrame) -> list[dt.date]:
    # A micro-batch holds a bounded number of marker rows (maxFilesPerTrigger).
    return sorted({r[0] for r in batch.select("day").distinct().collect() if r[0] is not None})


def run_stream(spark: SparkSession, markers_root: str, checkpoint: str,
               handle: Callable[[list[dt.date], int], None], files_per_batch: int = 1) -> None:
    """Consume every available marker, one micro-batch at a time, then stop.

    ``handle`` gets the days of a batch and its number, which goes on after a restart.
    """
    stream = (spark.readStream.schema(MARKER_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(markers_root))
    query = (stream.writeStream
             .foreachBatch(lambda batch, number: handle(_batch_days(batch), number))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_history_updates(spark: SparkSession, paths: LakePaths, markers_root: str,
                           checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Merge every landed day announced on the marker stream; returns the history."""
    run_stream(spark, markers_root, checkpoint,
               lambda days, _: merge_landed_days(spark, paths, days), files_per_batch)
    return read_history(spark, paths)


def stream_daily_gmv(spark: SparkSession, paths: LakePaths, markers_root: str, checkpoint: str,
                     result_root: str, files_per_batch: int = 1) -> DataFrame:
    """Live daily approved GMV: after each merged batch the result table is refreshed.

    The result is recomputed from the current history and written to a new
    folder per batch, ``result_root/batch=N`` (never over a folder being
    read). Returns the result after the last batch.
    """
    written = []

    def handle(days: list[dt.date], number: int) -> None:
        merge_landed_days(spark, paths, days)
        target = f"{result_root.rstrip('/')}/batch={number:06d}"
        daily_approved_gmv(read_history(spark, paths)).write.mode("overwrite").parquet(target)
        written.append(target)

    run_stream(spark, markers_root, checkpoint, handle, files_per_batch)
    if not written:
        return daily_approved_gmv(read_history(spark, paths))
    return spark.read.parquet(written[-1])
