"""Catalog helpers: typed tables over written folders, and named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Table property that marks declarations of this library.
_DECLARED = "gmvlake.declared"


def declare_table(spark: SparkSession, name: str, schema: T.StructType,
                  partition_columns: list[str], location: str) -> DataFrame:
    """Declare an external, typed Parquet table over ``location``.

    The table is (re)declared with its schema and partition columns and its
    partitions are discovered from the folders. Only an earlier declaration
    of this function is replaced, which leaves its data in place, since the table
    is external; any other table of that name raises an error.
    """
    if spark.catalog.tableExists(name):
        properties = {r[0] for r in spark.sql(f"SHOW TBLPROPERTIES `{name}`").collect()}
        if _DECLARED not in properties:
            raise ValueError(f"table {name} exists and was not declared by this library; choose another name")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_columns)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    partitioned = f" PARTITIONED BY ({parts})" if partition_columns else ""
    spark.sql(f"CREATE TABLE `{name}` ({cols}) USING parquet{partitioned} LOCATION '{location}' TBLPROPERTIES ('{_DECLARED}' = 'true')")
    if partition_columns:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a frame under a name so SQL users can query it."""
    df.createOrReplaceTempView(name)
    return df
