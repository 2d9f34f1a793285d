"""Landing exported change logs: one folder per landing day, the layout that every daily run reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.functions.days import landing_day
from gmvlake.sources.sinks import replace_partition, replace_partitions

_FOLDERS = ["year", "month", "day"]


def undated_path(root: str, table: str) -> str:
    """Where rows without a valid landing day are kept, outside the day folders."""
    return f"{root.rstrip('/')}/undated/{table}"


def land_log(log: DataFrame, root: str, table: str, export: str = "full") -> None:
    """Store each row of an exported log under ``root/table/year=YYYY/month=MM/day=DD``, as delivered.

    The day folders that the export has rows for are replaced and all others stay, so an export must hold
    whole days, and landing it twice changes nothing. Rows whose ``transaction_date`` doesn't begin with a valid
    day are kept apart for each ``export`` name: landing that export again replaces them.
    """
    rows = log.withColumn("_landed", landing_day("transaction_date"))
    # Folder names are made after the shuffle.
    dated = rows.where(F.col("_landed").isNotNull()).hint("rebalance", "_landed").select(
        *log.columns, *[F.date_format("_landed", pattern).alias(name) for name, pattern in zip(_FOLDERS, ("yyyy", "MM", "dd"))])
    replace_partitions(dated.sortWithinPartitions(*_FOLDERS), f"{root.rstrip('/')}/{table}", _FOLDERS)
    replace_partition(rows.where(F.col("_landed").isNull()).drop("_landed"), undated_path(root, table), "export", export)


def landed_rows(spark: SparkSession, root: str, tables: dict[str, T.StructType]) -> DataFrame:
    """Rows and distinct purchases stored per log and landing day: ``source``, ``day``, ``row_count``, ``purchases``.

    ``day`` is null for rows that are kept apart. ``tables`` gives the schema of each landed log.
    """
    counts = []
    for table, schema in tables.items():
        purchase = [f for f in schema.fields if f.name == "purchase_id"]
        text = [T.StructField(name, T.StringType()) for name in _FOLDERS]
        dated = spark.read.schema(T.StructType(purchase + text)).parquet(f"{root.rstrip('/')}/{table}")
        apart = spark.read.schema(T.StructType(purchase)).parquet(undated_path(root, table))
        rows = (dated.select("purchase_id", F.concat_ws("-", *_FOLDERS).cast("date").alias("day"))
                .unionByName(apart.select("purchase_id", F.lit(None).cast("date").alias("day"))))
        counts.append(rows.groupBy(F.lit(table).alias("source"), "day").agg(
            F.count("*").alias("row_count"), F.countDistinct("purchase_id").alias("purchases")))
    return reduce(DataFrame.unionByName, counts)
