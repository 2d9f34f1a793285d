"""Row numbers within groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.session import fresh_folder


def numbered(rows: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """``rows`` with their number from 1 within ``keys``, by ``order``.

    Rows are sorted over range partitions and stored, so a group spreads over as many tasks as it needs. A
    row's number is its place in its partition plus the rows of its group in the partitions before. Only these counts,
    at most one for each group and partition, are broadcast. Nulls in ``keys`` are a group.
    """
    spark = rows.sparkSession
    group = [F.col(k).asc_nulls_first() for k in keys]
    path = fresh_folder(spark, "sorted")
    (rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
     .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")).write.parquet(path))
    placed = spark.read.parquet(path)
    parts = placed.groupBy(*keys, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_rows")
    parts = F.broadcast(parts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_of"), (before - F.col("_first") + 1).alias("_offset")))
    same = F.col("_part") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return placed.join(parts, same).select(*rows.columns, (F.col("_place") + F.col("_offset")).cast("int").alias(name))
