"""Named jobs over a lake folder: each takes (spark, folder) and returns a frame.

A lake folder holds the delivered tables as ``<folder>/<name>.parquet``:
the three change logs, the delivered history and the two ranking tables.
Every job reads whole tables. Jobs that must store their result (history,
snapshots, closes, serving tables) write to a new folder under the session's
checkpoint root and return what reads back. Parameters not given default to
values derived from the data (the busiest landing day, month ends of the
landing span), computed with Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.functions.days import parse_day
from gmvlake.functions.hashing import row_hash
from gmvlake.operators import approx, quality, reports, revenue, state
from gmvlake.operators.history import latest_versions, repaired, version_order
from gmvlake.plans import lake
from gmvlake.plans import v1 as older
from gmvlake.plans.compaction import TARGET_BYTES, compact_history, compaction_report
from gmvlake.plans.storage import SNAPSHOT_TABLE, LakePaths, read_history, write_history
from gmvlake.session import fresh_folder
from gmvlake.sources.catalog import declare_table, publish_view
from gmvlake.sources.landing import land_log, landed_rows
from gmvlake.sources.readers import read_stored_history, read_table
from gmvlake.sources.schemas import FACT_PURCHASE, HISTORY_COLUMNS, HISTORY_TABLE, LOGS, STATE_COLUMNS
from gmvlake.sources.sinks import read_partitioned, replace_partition, write_if_nonempty, write_partitioned

# ---------------------------------------------------------------- rankings


def top_producers_2021(spark: SparkSession, folder: str, year: int = 2021, n: int = 50) -> DataFrame:
    """The n producers with the highest revenue from released orders of a year."""
    return revenue.top_producers(*lake.ranking_tables(spark, folder), year=year, n=n)


def top2_products_per_producer(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Each producer's k best-selling products by revenue, over all years."""
    return revenue.top_products_per_producer(*lake.ranking_tables(spark, folder), k=k)


def producer_revenue(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Revenue and purchases per producer, optionally within an order-day range."""
    return revenue.producer_revenue(*lake.ranking_tables(spark, folder), start, end)


def producer_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per producer and product."""
    return revenue.producer_product_revenue(*lake.ranking_tables(spark, folder))


def purchase_revenue_lines(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """One revenue line per released purchase with its item."""
    return revenue.revenue_lines(*lake.ranking_tables(spark, folder), start, end)


def producer_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per producer and order year with the rank within the year."""
    return revenue.producer_revenue_by_year(*lake.ranking_tables(spark, folder))


# ------------------------------------------------------- state from the logs


def latest_purchase_state(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Latest purchase-log event per purchase."""
    return state.latest_purchase_state(lake.logs(spark, folder)[0], day)


def latest_item_state(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Latest item per purchase."""
    return state.latest_item_state(lake.logs(spark, folder)[1], day)


def latest_extra_state(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Latest subsidiary per purchase."""
    return state.latest_extra_state(lake.logs(spark, folder)[2], day)


def purchase_state_full(spark: SparkSession, folder: str) -> DataFrame:
    """One state row per purchase seen in any log, all events as one batch."""
    return state.purchase_state_full(*lake.logs(spark, folder))


def snapshot_as_of(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Older-form snapshot of day D, stored under snapshot day D and read back."""
    day = parse_day(day) if day is not None else lake.busiest_day(spark, folder)
    snap = state.snapshot_as_of(*lake.logs(spark, folder), day)
    root = fresh_folder(spark, "snapshot-v1")
    replace_partition(snap.drop("transaction_date"), root, "transaction_date", day)
    stored = spark.read.parquet(root).where(F.col("transaction_date") == F.lit(day))
    return stored.select(*snap.columns)


def history_initial_load(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """First history from purchase state up to day D: one open version per purchase."""
    day = parse_day(day) if day is not None else lake.busiest_day(spark, folder)
    st = state.purchase_state_full(*lake.logs(spark, folder), day=day)
    first = st.select(
        "purchase_id", F.col("transaction_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        *STATE_COLUMNS[1:], row_hash().alias("hash_diff"))
    paths = LakePaths.under("", fresh_folder(spark, "initial-history"))
    write_history(first, paths)
    return read_history(spark, paths)


# ------------------------------------------------------------------ history


def backfill_history(spark: SparkSession, folder: str, end=None, path: str | None = None) -> DataFrame:
    """Full type-2 history from the logs and the delivered history, in one job.

    The history is written partitioned by valid_from to ``path``/history, by
    default under a new folder, and read back.
    """
    paths = LakePaths.under("", path or fresh_folder(spark, "backfill"))
    write_history(lake.versions(spark, folder, end=end), paths)
    return read_history(spark, paths)


def history_compaction(spark: SparkSession, folder: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the history from one folder per day into few files per month, and report what each month holds."""
    daily = LakePaths.under("", fresh_folder(spark, "daily-history"))
    write_history(lake.versions(spark, folder), daily)
    return compaction_report(spark, daily, compact_history(spark, daily, fresh_folder(spark, "compacted-history"), target_bytes))


def current_purchase_state(spark: SparkSession, folder: str, status: str | None = None) -> DataFrame:
    """Current version of each purchase, optionally of one status."""
    return reports.current_state(lake.history(spark, folder), status)


def purchase_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Change-detection hash of each purchase's current attributes."""
    return reports.purchase_row_hash(lake.history(spark, folder))


def daily_approved_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily approved GMV per subsidiary, newest day first."""
    return reports.daily_approved_gmv(lake.history(spark, folder))


def gmv_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative approved GMV per subsidiary by day."""
    return reports.gmv_running_total(reports.daily_approved_gmv(lake.history(spark, folder)))


def monthly_gmv_current(spark: SparkSession, folder: str) -> DataFrame:
    """GMV per month and subsidiary over every purchase's current version."""
    return reports.monthly_gmv_current(lake.history(spark, folder))


def producer_monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Approved GMV per producer and month."""
    return reports.producer_monthly_gmv(lake.history(spark, folder))


def top_producers_by_month(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n producers with the highest approved GMV in each month."""
    return reports.top_producers_by_month(reports.producer_monthly_gmv(lake.history(spark, folder)), n)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status changes between consecutive versions."""
    return reports.status_transitions(lake.history(spark, folder))


def subsidiary_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose subsidiary switched, with the number of switches."""
    return reports.subsidiary_switches(lake.history(spark, folder))


def refund_rate_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each producer's once-approved purchases now refunded."""
    return reports.refund_rate_by_producer(lake.history(spark, folder))


def release_lag_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Order-to-release hours per producer."""
    return reports.release_lag_by_producer(lake.history(spark, folder))


def buyer_repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers with more than one purchase."""
    return reports.buyer_repeat_purchases(lake.history(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought by the same buyers, for cross-selling."""
    return reports.products_bought_together(lake.history(spark, folder))


def daily_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases opened per order day and their current status."""
    return reports.daily_purchase_funnel(lake.history(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of unit price per subsidiary."""
    return approx.approx_price_quantiles(lake.history(spark, folder))


def history_analysis_view(spark: SparkSession, folder: str, table: str = "gmv_history",
                          path: str | None = None) -> DataFrame:
    """Serve the history as a table and publish the analysis view over it.

    The history is written partitioned by transaction_date and declared as
    ``table`` over ``path`` (by default a new folder); ``view_gmv_history_analysis``
    adds the reference month and the per-purchase-day line number.
    """
    root = path or fresh_folder(spark, "served-history")
    hist = lake.history(spark, folder)
    write_partitioned(hist, root, ["transaction_date"], sort_within=("purchase_id",))
    types = {f.name: f.dataType for f in HISTORY_TABLE.fields}
    types.update(valid_to=T.DateType(), is_current=T.BooleanType())
    served_schema = T.StructType([T.StructField(c, types[c], True)
                                  for c in HISTORY_COLUMNS if c != "transaction_date"]
                                 + [T.StructField("transaction_date", T.DateType(), True)])
    served = declare_table(spark, table, served_schema, ["transaction_date"], root)
    publish_view(reports.history_analysis(served), "view_gmv_history_analysis")
    return spark.table("view_gmv_history_analysis")


def history_as_of_days(spark: SparkSession, folder: str, days: list | None = None) -> DataFrame:
    """Each purchase's valid version on each listed day."""
    days = days if days is not None else lake.span_month_ends(spark, folder)
    return reports.history_as_of_days(lake.history(spark, folder), days)


def incremental_state_day(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Purchase state after landing day D: latest version per purchase."""
    day = parse_day(day) if day is not None else lake.busiest_day(spark, folder)
    return latest_versions(lake.history(spark, folder, end=day)).select(*STATE_COLUMNS)


def changed_purchases(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Purchases whose current version day D's merge closes, with old and new values."""
    day = parse_day(day) if day is not None else lake.busiest_day(spark, folder)
    v = lake.versions(spark, folder, end=day)
    w = Window.partitionBy("purchase_id").orderBy(*version_order(v))
    paired = v.select(
        "purchase_id", "valid_from", "purchase_status", "subsidiary",
        F.lag("valid_from").over(w).alias("old_valid_from"),
        F.lag("purchase_status").over(w).alias("old_status"),
        F.lag("subsidiary").over(w).alias("old_subsidiary"),
        F.lag("_raw_valid_to").over(w).alias("old_raw_valid_to"),
        F.lag("_phase").over(w).alias("old_phase"))
    hit = paired.where((F.col("valid_from") == F.lit(day)) & F.col("old_valid_from").isNotNull()
                       & F.col("old_raw_valid_to").isNull())
    return hit.select("purchase_id", "old_valid_from", "old_status",
                      F.col("purchase_status").alias("new_status"), "old_subsidiary",
                      F.col("subsidiary").alias("new_subsidiary"))


def new_purchases(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Purchases first seen on landing day D and which logs had them."""
    day = parse_day(day) if day is not None else lake.busiest_day(spark, folder)
    v = lake.versions(spark, folder, end=day)
    firsts = _first_versions(v)
    hit = firsts.where(F.col("valid_from") == F.lit(day))
    sources = F.concat_ws(",", F.when(F.col("has_p"), F.lit("purchase")),
                          F.when(F.col("has_i"), F.lit("item")), F.when(F.col("has_e"), F.lit("extra")))
    return hit.select("purchase_id", sources.alias("sources"))


def _first_versions(v: DataFrame) -> DataFrame:
    """Each purchase's first version (smallest valid_from), with its flags."""
    best = v.groupBy("purchase_id").agg(F.min(F.struct(
        "valid_from", "has_p", "has_i", "has_e")).alias("m"))
    return best.select("purchase_id", "m.*")


def snapshot_day_write(spark: SparkSession, folder: str, day=None, path: str | None = None) -> DataFrame:
    """Snapshot slice of day D: purchases whose state after D reports on D.

    It replaces D's slice in the table at ``path``, by default a new folder.
    An empty slice keeps what was stored.
    """
    day = parse_day(day) if day is not None else lake.busiest_day(spark, folder)
    st = latest_versions(lake.history(spark, folder, end=day))
    slice_ = st.where(F.col("transaction_date") == F.lit(day)).select(
        *[c for c in STATE_COLUMNS if c != "transaction_date"], F.lit(day).alias("processing_date"))
    root = path or fresh_folder(spark, "snapshot")
    write_if_nonempty(slice_, root, "transaction_date", day)
    stored = read_partitioned(spark, root, SNAPSHOT_TABLE).where(F.col("transaction_date") == F.lit(day))
    return stored.select("processing_date", "transaction_date",
                         *[c for c in STATE_COLUMNS if c != "transaction_date"])


def monthly_close(spark: SparkSession, folder: str, day=None, path: str | None = None) -> DataFrame:
    """Monthly GMV close as of day D, stored under as_of_date D and read back.

    Other closes in the table at ``path``, by default a new folder, stay.
    """
    day = parse_day(day) if day is not None else lake.busiest_day(spark, folder)
    st = latest_versions(lake.history(spark, folder, end=day))
    close = reports.monthly_close_rows(st, day).withColumn(
        "created_at", F.lit(dt.datetime.now()).cast("timestamp_ntz"))
    root = path or fresh_folder(spark, "monthly-close")
    replace_partition(close.drop("as_of_date").coalesce(1), root, "as_of_date", day)
    stored = spark.read.parquet(root).where(F.col("as_of_date") == F.lit(day))
    return stored.select("reference_month", "subsidiary", "monthly_gmv", "as_of_date")


def monthly_close_series(spark: SparkSession, folder: str, days: list | None = None) -> DataFrame:
    """Monthly closes as of many days (default: month ends) in one job."""
    days = days if days is not None else lake.span_month_ends(spark, folder)
    closes = reports.closes_as_of(lake.versions(spark, folder), days)
    return closes.select("as_of_date", "reference_month", "subsidiary", "monthly_gmv")


def _two_closes(spark: SparkSession, folder: str, a, b) -> tuple[dt.date, dt.date]:
    """Days of two closes, by default the busiest and the last landing day."""
    a = parse_day(a) if a is not None else lake.busiest_day(spark, folder)
    b = parse_day(b) if b is not None else lake.landing_span(spark, folder)[1]
    if not a < b:
        raise ValueError(f"first close {a} must be before second close {b}")
    return a, b


def gmv_change_causes(spark: SparkSession, folder: str, a=None, b=None) -> DataFrame:
    """Why each month's GMV changed between closes A and B: new purchases, moves, corrected amounts."""
    return reports.gmv_change_causes(lake.versions(spark, folder), *_two_closes(spark, folder, a, b))


def gmv_restatements(spark: SparkSession, folder: str, a=None, b=None) -> DataFrame:
    """Change of each month's GMV between closes A and B (A < B)."""
    a, b = _two_closes(spark, folder, a, b)
    closes = reports.closes_as_of(lake.versions(spark, folder), [a, b])
    return reports.gmv_restatements(closes, a, b)


def subsidiary_totals(spark: SparkSession, folder: str, days: list | None = None,
                      all_closes: bool = False) -> DataFrame:
    """Total monthly GMV per subsidiary from the latest close (or all closes)."""
    days = days if days is not None else lake.event_month_ends(spark, folder)
    closes = reports.closes_as_of(lake.versions(spark, folder), days)
    return reports.subsidiary_totals(closes, all_closes)


def fact_purchase_load(spark: SparkSession, folder: str, table: str = "fact_purchase",
                       path: str | None = None) -> DataFrame:
    """Load the typed serving table, partitioned by transaction_date.

    It is declared as ``table`` over ``path``, by default a new folder.
    """
    root = path or fresh_folder(spark, "fact-purchase")
    rows = reports.fact_purchase_rows(lake.history(spark, folder))
    write_partitioned(rows, root, ["transaction_date"], sort_within=("purchase_id",))
    loaded = declare_table(spark, table, FACT_PURCHASE, ["transaction_date"], root)
    return loaded.select("transaction_date", "purchase_id", "subsidiary", "item_quantity",
                        "unit_price", "item_gmv")


def daily_gmv_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Daily GMV per subsidiary from the fact_purchase serving table."""
    return reports.daily_gmv(fact_purchase_load(spark, folder))


# ------------------------------------------------ delivered history checks


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the delivered history that are current and not current."""
    return reports.version_counts(read_stored_history(spark, folder))


def history_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First rows of the delivered history in a fixed order."""
    return reports.history_preview(read_stored_history(spark, folder), n).select(
        "purchase_id", "valid_from", "valid_to", "is_current", "purchase_status", "subsidiary",
        "item_gmv", "hash_diff")


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose delivered history breaks the type-2 rules."""
    return quality.history_problems(read_stored_history(spark, folder))


def history_repair(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Repair the delivered history into a new table at ``path``, by default a new folder; the delivered one stays."""
    root = path or fresh_folder(spark, "repaired-history")
    rows = repaired(read_stored_history(spark, folder))
    write_partitioned(rows, root, ["valid_from"], sort_within=("purchase_id",))
    return spark.read.parquet(root).select(*HISTORY_COLUMNS)


# --------------------------------------------------------------- log checks


def land_change_logs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the three change logs by day under ``root``, by default a new folder, and count what was stored."""
    root = root or fresh_folder(spark, "landing")
    exports = {table: read_table(spark, folder, table) for table, _ in LOGS.values()}
    for table, log in exports.items():
        land_log(log, root, table)
    return landed_rows(spark, root, {table: log.schema for table, log in exports.items()})


def _named_logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    p, i, e = lake.logs(spark, folder)
    return {LOGS["purchase"][0]: p, LOGS["item"][0]: i, LOGS["extra"][0]: e}


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows that cannot be placed in purchase state, with the reason.

    Quarantined rows are written apart (partitioned by source) and read
    back; the clean rows pass on unchanged.
    """
    parts = [quality.split_quarantine(log, name)[0] for name, log in _named_logs(spark, folder).items()]
    bad = parts[0].unionByName(parts[1]).unionByName(parts[2])
    root = fresh_folder(spark, "quarantine")
    write_partitioned(bad, root, ["source"])
    return spark.read.parquet(root).select("source", "purchase_id", "transaction_datetime",
                                           "transaction_date", "reason")


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per log and landing-day string."""
    parts = [quality.duplicate_events(log, name) for name, log in _named_logs(spark, folder).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events per log by days between the event and its landing day."""
    parts = [quality.late_arrivals(log, name) for name, log in _named_logs(spark, folder).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_item_events(spark: SparkSession, folder: str) -> DataFrame:
    """Item and extra events that arrived before any purchase event."""
    p, i, e = lake.logs(spark, folder)
    return quality.orphan_events(p, {LOGS["item"][0]: i, LOGS["extra"][0]: e},
                                 read_stored_history(spark, folder))


def subsidiary_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered subsidiary values that are not exactly a known subsidiary."""
    return quality.subsidiary_variants(lake.logs(spark, folder)[2])


def price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose item price was corrected."""
    return quality.price_corrections(lake.logs(spark, folder)[1])


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per producer and order month."""
    return approx.approx_distinct_buyers(lake.logs(spark, folder)[0])


def approx_top_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products holding at least one percent of item events."""
    return approx.frequent_products(lake.logs(spark, folder)[1], share)


# ------------------------------------------------------------ older job


def history_close_or_insert_v1(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The older merge of snapshot_as_of(D) into the delivered history."""
    day = parse_day(day) if day is not None else lake.busiest_day(spark, folder)
    snap = state.snapshot_as_of(*lake.logs(spark, folder), day)
    return older.close_or_insert_v1(read_stored_history(spark, folder), snap, day)


def monthly_snapshot_totals_v1(spark: SparkSession, folder: str, days: list | None = None) -> DataFrame:
    """The older rollup over the snapshots of many days (default: month ends)."""
    days = days if days is not None else lake.span_month_ends(spark, folder)
    return older.snapshot_totals_v1(*lake.logs(spark, folder), days)


def v1_range_run(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The older job over a short range (default: three days to the busiest day)."""
    end = parse_day(end) if end is not None else lake.busiest_day(spark, folder)
    start = parse_day(start) if start is not None else end - dt.timedelta(days=2)
    return older.v1_range_run(spark, *lake.logs(spark, folder), fresh_folder(spark, "v1"), start, end)
