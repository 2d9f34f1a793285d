"""Loading a lake folder and deriving default parameters from its data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvlake.functions.days import landing_day, month_ends
from gmvlake.operators.history import backfill, build_versions
from gmvlake.sources.readers import conform, read_log, read_stored_history, read_table
from gmvlake.sources.schemas import PRODUCT_ITEM_RANKING, PURCHASE_RANKING


def logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The purchase, item and extra-info logs of a lake folder, conformed."""
    return read_log(spark, folder, "purchase"), read_log(spark, folder, "item"), read_log(spark, folder, "extra")


def ranking_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The static purchase and item tables used by the revenue rankings."""
    return (conform(read_table(spark, folder, "purchase"), PURCHASE_RANKING),
            conform(read_table(spark, folder, "product_item"), PRODUCT_ITEM_RANKING))


def history(spark: SparkSession, folder: str, end=None) -> DataFrame:
    """Backfilled history of a lake folder over landing days up to ``end``."""
    return backfill(read_stored_history(spark, folder), *logs(spark, folder), end=end)


def versions(spark: SparkSession, folder: str, end=None) -> DataFrame:
    """Backfilled history with helper columns (see ``build_versions``)."""
    return build_versions(read_stored_history(spark, folder), *logs(spark, folder), end=end)


def _landing_days(spark: SparkSession, folder: str) -> DataFrame:
    parts = [read_log(spark, folder, log).select(landing_day("transaction_date").alias("day"))
             for log in ("purchase", "item", "extra")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("day").isNotNull())


def landing_span(spark: SparkSession, folder: str) -> tuple[dt.date, dt.date]:
    """First and last landing day over the three logs."""
    row = _landing_days(spark, folder).agg(F.min("day"), F.max("day")).first()
    return row[0], row[1]


def busiest_day(spark: SparkSession, folder: str) -> dt.date:
    """Landing day with the most purchase-log rows (ties: the earliest)."""
    days = read_log(spark, folder, "purchase").select(landing_day("transaction_date").alias("day"))
    row = (days.where(F.col("day").isNotNull()).groupBy("day").count()
           .orderBy(F.col("count").desc(), F.col("day")).first())
    return row[0]


def span_month_ends(spark: SparkSession, folder: str) -> list[dt.date]:
    """Last day of each month from the first to the last landing day."""
    first, last = landing_span(spark, folder)
    return month_ends(first, last)


def event_month_ends(spark: SparkSession, folder: str) -> list[dt.date]:
    """Last day of each month that has landed events."""
    months = (_landing_days(spark, folder).select(F.trunc("day", "month").alias("m")).distinct()
              .select(F.last_day("m")).collect())
    return sorted(r[0] for r in months)
