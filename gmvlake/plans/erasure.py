"""Erasing buyers from stored tables, keeping their purchases and GMV.

Only partitions that hold a listed buyer are rewritten; all other files stay as they are. Each table's
new rows are first written to a work folder and counted there, so a stop midway loses nothing:
erasing again with the same work folder puts the finished rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.functions.hashing import row_hash
from gmvlake.plans.storage import LakePaths
from gmvlake.sources.landing import undated_path
from gmvlake.sources.schemas import LOGS
from gmvlake.sources.sinks import COMPRESSION, path_exists, replace_partitions


def most_active_buyers(purchase_log: DataFrame, n: int = 100) -> list[str]:
    """The ``n`` buyers with the most rows in the purchase log (ties: the smaller id as text)."""
    counts = purchase_log.where(F.col("buyer_id").isNotNull()).groupBy("buyer_id").count()
    return [r.buyer_id for r in counts.orderBy(F.desc("count"), "buyer_id").limit(n).collect()]


def _read_all(spark: SparkSession, root: str, partitions: list[str]) -> DataFrame:
    """A stored table with every column that any file has, and partition values as their folders spell them."""
    found = spark.read.option("mergeSchema", True).parquet(root).schema
    return spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) if f.name in partitions else f for f in found])).parquet(root)


def erase_from_table(spark: SparkSession, root: str, partitions: list[str], buyers: list[str], work: str) -> None:
    """Set ``buyer_id`` to NULL where it is one of ``buyers``, and compute such a row's ``hash_diff`` anew if it has one.

    Ids are compared exactly. A table that doesn't exist yet is skipped.
    """
    if not path_exists(spark, root):
        return
    if not path_exists(spark, f"{work}/_SUCCESS"):
        table, listed = _read_all(spark, root, partitions), F.col("buyer_id").isin(buyers)
        folder = F.to_json(F.struct(*partitions))
        hit = [r[0] for r in table.where(listed).select(folder).distinct().collect()]  # at most one a partition
        if not hit:
            return
        old = table.where(folder.isin(hit))
        erased = old.withColumn("_listed", F.coalesce(listed, F.lit(False))).withColumn("buyer_id", F.when(~F.col("_listed"), F.col("buyer_id")))
        if "hash_diff" in table.columns:
            erased = erased.withColumn("hash_diff", F.when(F.col("_listed"), row_hash()).otherwise(F.col("hash_diff")))
        erased.select(table.columns).write.mode("overwrite").parquet(work, compression=COMPRESSION)
        if spark.read.parquet(work).count() != old.count():
            raise RuntimeError(f"{root} changed while buyers were erased; nothing was replaced")
    # The work files hold the rows as the old files grouped them, so each task has few partitions and nothing is shuffled.
    replace_partitions(spark.read.parquet(work).sortWithinPartitions(*partitions, "purchase_id"), root, partitions)


def erase_buyers(spark: SparkSession, paths: LakePaths, buyers: list[str], work: str) -> None:
    """Erase ``buyers`` from the landed purchase log, the snapshots, the history and the copies of its state.

    ``work`` is a new folder for this request. No version is opened, closed or merged, and monthly closes hold no
    buyers. No daily run may write meanwhile. Logs that land later can bring an id back: erase again then.
    """
    log = LOGS["purchase"][0]
    tables = {
        "log": (f"{paths.landing.rstrip('/')}/{log}", ["year", "month", "day"]),
        "undated": (undated_path(paths.landing, log), ["export"]),
        "snapshot": (paths.snapshot, ["transaction_date"]),
        "history": (paths.history, ["delivered", "valid_from"]),
    }
    if paths.months:
        tables["months"] = f"{paths.months}/versions", ["month"]
    if paths.state:
        tables["state"] = paths.state, ["through"]
    for name, (root, partitions) in tables.items():
        erase_from_table(spark, root, partitions, buyers, f"{work.rstrip('/')}/{name}")
