"""Captures judged by the URL lists in force when they were fetched.

Lists change: a host is entered on one day and taken off on another. Dated
entries become validity intervals, and each capture is joined as of its
fetch time with the intervals of its host and of every parent domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.llm.tables import broadcast_if_small, written


def intervals(entries: DataFrame) -> DataFrame:
    """Times during which hosts stood on a list: ``host``, ``category``, ``valid_from``, ``valid_to``.

    ``entries`` has ``host``, ``category``, ``listed_at`` and ``listed`` (false: taken off). An entry holds
    until the next one for the same host and category; the last one holds on (``valid_to`` is
    null). At equal times, taking off wins. Entries without a host, time or state are ignored.
    """
    rows = (entries.where("host is not null and listed_at is not null and listed is not null")
            .groupBy(F.lower(F.rtrim("host", F.lit("."))).alias("host"), "category", "listed_at").agg(F.min("listed").alias("listed")))
    following = F.lead("listed_at").over(Window.partitionBy("host", "category").orderBy("listed_at"))
    return (rows.withColumn("valid_to", following).where("listed")
            .select("host", "category", F.col("listed_at").alias("valid_from"), "valid_to"))


def host_of(url):
    """Lower-case host of a URL without user and port; empty if there is none."""
    return F.rtrim(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("."))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture was on a list when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns these with ``host``,
    ``categories`` (of the entries in force for the host or a parent domain, sorted) and
    ``blocked``, one row for each row of ``captures``. Captures without a host or time match
    nothing. Rows with one ``page_id``, URL and time share one verdict. Other columns are ignored.
    """
    rows = captures.select("page_id", "url", "fetched_at", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"))
    lists = written(intervals(entries), "list-intervals").withColumnRenamed("host", "domain")
    # Verdicts depend on host and time only, so a busy host is looked up once for each time.
    asked = rows.where("host <> '' and fetched_at is not null").select("host", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = (asked.withColumn("domain", F.explode(domains)).join(broadcast_if_small(lists), "domain")
             .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
             .groupBy("host", "fetched_at").agg(F.sort_array(F.collect_set("category")).alias("categories"), F.lit(True).alias("blocked")))
    return (rows.join(written(found, "listed-hosts"), ["host", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", "host", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    F.coalesce("blocked", F.lit(False)).alias("blocked")))
