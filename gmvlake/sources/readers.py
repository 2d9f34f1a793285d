"""Readers: lake tables, conformed change logs and landing-day folders.

A lake folder holds one Parquet table per name (``<folder>/<name>.parquet``).
A landing zone holds each log's delivered files by landing day,
``<root>/<table>/year=YYYY/month=MM/day=DD/``, and the daily job reads only
the folder of the day it processes.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.functions.days import day_folder, landing_day, parse_day
from gmvlake.sources.schemas import LOGS, STORED_HISTORY


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fix a frame to a declared schema in one projection.

    Declared columns are cast with ``try_cast`` (a value that does not
    convert becomes NULL), missing ones are added as typed NULL, undeclared
    ones are dropped and the declared order is restored. Names match
    case-sensitively.
    """
    present = set(df.columns)
    exprs = []
    for field in schema.fields:
        if field.name in present:
            source = df[field.name]
            expr = source if df.schema[field.name].dataType == field.dataType else source.try_cast(field.dataType)
        else:
            expr = F.lit(None).cast(field.dataType)
        exprs.append(expr.alias(field.name))
    return df.select(*exprs)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a lake folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """A whole change log ('purchase', 'item' or 'extra'), conformed."""
    table, schema = LOGS[log]
    return conform(read_table(spark, folder, table), schema)


def read_stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered type-2 history, conformed."""
    return conform(read_table(spark, folder, "purchase_history"), STORED_HISTORY)


def _is_missing_path(error: AnalysisException) -> bool:
    condition = ""
    for getter in ("getCondition", "getErrorClass"):
        if hasattr(error, getter):
            condition = getattr(error, getter)() or ""
            if condition:
                break
    # A folder without data files (only a success marker, say) has no schema to infer.
    return any(name in (condition or str(error)) for name in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"))


def holds_files(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists and holds Parquet files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and any(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(path))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                          infer: bool = True) -> DataFrame:
    """Parquet at ``path`` conformed to ``schema``; a missing path is empty.

    Only a missing path or one without data files becomes an empty typed table; any other read error
    (a corrupt file, no permission) is raised. With ``infer`` the files'
    own schema is read first and then conformed, so a drifted day (missing,
    extra or retyped columns) still loads.
    """
    try:
        if infer:
            df = spark.read.option("mergeSchema", "true").parquet(path)
            return conform(df, schema)
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if _is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise


def read_day_batch(spark: SparkSession, landing_root: str, log: str, day) -> DataFrame:
    """One landing day of a log, conformed, with its parsed ``day`` column.

    Reads ``<root>/<table>/year=YYYY/month=MM/day=DD/`` only. Rows are
    returned as delivered, repeats included; a missing folder gives no rows.
    """
    table, schema = LOGS[log]
    df = read_parquet_or_empty(spark, day_folder(landing_root, table, day), schema)
    return df.withColumn("day", landing_day("transaction_date"))


def _read_folders(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    """Day folders conformed to ``schema``, in one scan for all whose column types agree."""
    try:
        return conform(spark.read.option("mergeSchema", "true").parquet(*folders), schema)
    except Py4JJavaError as error:
        if len(folders) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    half = len(folders) // 2
    return _read_folders(spark, folders[:half], schema).unionByName(_read_folders(spark, folders[half:], schema))


def read_landed_days(spark: SparkSession, landing_root: str, log: str,
                     days: list[dt.date]) -> DataFrame:
    """Several landing days of a log, read from their folders alone."""
    table, schema = LOGS[log]
    folders = [day_folder(landing_root, table, d) for d in sorted({parse_day(d) for d in days})]
    folders = [f for f in folders if holds_files(spark, f)]
    rows = _read_folders(spark, folders, schema) if folders else spark.createDataFrame([], schema)
    return rows.withColumn("day", landing_day("transaction_date"))
