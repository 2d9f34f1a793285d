"""The daily job: landing-day folders to history, snapshot and monthly close.

Tables (all Parquet, all partitioned by a date):

* history: versions partitioned by ``delivered`` and ``valid_from``; a run
  for day D writes only the built versions of D and builds on earlier ones,
  so rerunning D gives identical tables and a day older than the latest
  stored version is refused. Delivered versions are never replaced.
* snapshot: the state of purchases whose reporting date is D, partitioned
  by ``transaction_date``; an empty slice keeps what was stored.
* monthly close: GMV per month and subsidiary over every purchase's state
  on D, partitioned by ``as_of_date``; earlier closes stay readable.
* current state: each purchase's latest version (see ``current_state``).
* progress: an append-only log of (step, day) completions, so an
  interrupted date range can be resumed with the days not complete in all
  three tables. A rebuild of the history makes later snapshots and closes
  incomplete.

Each day's steps run in the order history, snapshot, monthly close. Every
step replaces exactly one day's partition, so a crash at any point is
repaired by rerunning from the first incomplete day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.functions.days import day_spine, parse_day, reference_month
from gmvlake.functions.money import exact_sum
from gmvlake.operators.history import build_versions, day_winners, latest_versions, merge_day, storage_rows
from gmvlake.operators.membership import possibly_among
from gmvlake.operators.state import usable_events
from gmvlake.plans.current_state import deciding_rows, keep_state
from gmvlake.plans.storage import (
    HISTORY_PARTITIONS,
    LakePaths,
    dealt_by_day,
    last_done,
    latest_stored_day,
    layer,
    mark_done,
    mark_done_days,
    now,
    read_history,
    read_monthly,
    refuse_compacted,
    stored_days,
    versions_of,
)
from gmvlake.sources.readers import holds_files, read_day_batch
from gmvlake.sources.schemas import HISTORY_TABLE, STATE_COLUMNS
from gmvlake.sources.sinks import (
    partition_files,
    partition_path,
    partition_values,
    replace_partition,
    replace_partitions,
    write_if_nonempty,
)


def _day_logs(spark: SparkSession, landing: str, day: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_day_batch(spark, landing, log, day).drop("day") for log in ("purchase", "item", "extra"))


def prior_state(spark: SparkSession, paths: LakePaths, day, keys: DataFrame | None = None) -> DataFrame:
    """The state that events of ``day`` build on, per purchase (or of ``keys``).

    It is read from the state table and the days since. With ``keys`` these rows are
    semi-joined to those purchases before the aggregation, so only their versions
    are shuffled; at scale Spark can also prune the scan with a runtime Bloom filter
    built from the (small) key side.
    """
    day = parse_day(day)
    prior = deciding_rows(spark, paths, day - dt.timedelta(days=1)).where(F.col("delivered") | (F.col("valid_from") < F.lit(day)))
    if keys is not None:
        prior = prior.join(keys, "purchase_id", "left_semi")
    return latest_versions(prior, built_last=True)


def history_step(spark: SparkSession, paths: LakePaths, day, created_at: dt.datetime | None = None) -> None:
    """Merge day D's events into the history: write versions opened on D.

    Reads D's landing folders and, for the purchases seen on D only, their
    latest version before D. Raises ValueError when D is older than the
    latest stored valid_from, or lies in compacted months.
    """
    day = parse_day(day)
    refuse_compacted(spark, paths, day)
    latest = latest_stored_day(spark, paths)
    if latest is not None and day < latest:
        raise ValueError(f"day {day} is older than the latest stored version ({latest})")
    p, i, e = _day_logs(spark, paths.landing, day)
    winners = day_winners(p, i, e, end=day, start=day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prior_latest = prior_state(spark, paths, day, winners.select("purchase_id"))
        opened = merge_day(prior_latest, winners, day)
        rows = storage_rows(opened, created_at or now()).drop("valid_from", "delivered")
        replace_partition(rows, layer(paths, False), "valid_from", day)
    finally:
        winners.unpersist()
    mark_done(spark, paths, "history", day)


def _opened_on(spark: SparkSession, paths: LakePaths, day: dt.date) -> DataFrame:
    """State after ``day`` of the purchases with a version from that day."""
    built = versions_of(spark, paths, day, False)
    if not holds_files(spark, partition_path(layer(paths, True), "valid_from", day)):
        return built
    return latest_versions(built.unionByName(versions_of(spark, paths, day, True)))


def snapshot_step(spark: SparkSession, paths: LakePaths, day, keep_stored: bool = True) -> bool:
    """Replace the snapshot slice of D with purchases reported on D.

    A purchase is reported on D when its state after D has transaction_date
    D, which only versions opened on D can have. An empty slice keeps what
    was stored, unless ``keep_stored`` is off because the stored slice came
    from a history rebuilt since. Returns whether a slice was written.
    """
    day = parse_day(day)
    opened = _opened_on(spark, paths, day)
    slice_ = opened.where(F.col("transaction_date") == F.lit(day)).select(
        *[c for c in STATE_COLUMNS if c != "transaction_date"],
        F.lit(day).alias("processing_date"))
    written = write_if_nonempty(slice_, paths.snapshot, "transaction_date", day)
    if not written and not keep_stored:
        replace_partition(slice_, paths.snapshot, "transaction_date", day)
    mark_done(spark, paths, "snapshot", day)
    return written


#: What a close needs of a stored version.
_CLOSE_COLUMNS = ["purchase_id", "valid_from", "delivered", "transaction_date", "subsidiary", "item_gmv"]


def _close_parts(state: DataFrame, sign: int) -> DataFrame:
    """Signed contributions of purchase states to monthly groups."""
    return state.select(reference_month("transaction_date").alias("reference_month"), "subsidiary",
                        (F.col("item_gmv") * F.lit(float(sign))).alias("monthly_gmv"),
                        F.lit(sign).cast("bigint").alias("purchases"))


def reusable_close(spark: SparkSession, paths: LakePaths, day: dt.date) -> dt.date | None:
    """The latest close before ``day`` that the history still agrees with.

    It must be recorded as done after every history change on or before
    it, and no history partition may lie between it and ``day``; otherwise
    None (the close is then recomputed in full).
    """
    closes = [dt.date.fromisoformat(v) for v in partition_values(spark, paths.monthly, "as_of_date")]
    earlier = [c for c in closes if c < day]
    if not earlier:
        return None
    previous = max(earlier)
    if (any(previous < d < day for d in stored_days(spark, paths, False))
            or any(previous < d <= day for d in stored_days(spark, paths, True))):
        return None
    done = last_done(spark, paths)
    close_done = done["monthly"].get(previous)
    history_done = max((at for d, at in done["history"].items() if d <= previous), default=None)
    if close_done is None or (history_done is not None and history_done > close_done):
        return None
    return previous


def monthly_step(spark: SparkSession, paths: LakePaths, day, created_at: dt.datetime | None = None) -> None:
    """Replace the monthly close stored under as_of_date D.

    Incremental when the previous close is reusable: that close's groups,
    plus the versions opened on D, minus the versions they replace. Only the
    day's purchases are read from the history. Group purchase counts drop
    groups that become empty. Otherwise the close is computed from every
    purchase's latest version.
    """
    day = parse_day(day)
    previous = reusable_close(spark, paths, day)
    opened = _opened_on(spark, paths, day).select(*STATE_COLUMNS)
    if previous is None:
        parts = _close_parts(latest_versions(deciding_rows(spark, paths, day).select(*_CLOSE_COLUMNS)
                                             .where(F.col("valid_from") <= F.lit(day))), 1)
    else:
        replaced = latest_versions(deciding_rows(spark, paths, day - dt.timedelta(days=1)).select(*_CLOSE_COLUMNS).where(F.col("valid_from") < F.lit(day))
                                   .join(opened.select("purchase_id"), "purchase_id", "left_semi"))
        before = read_monthly(spark, paths).where(F.col("as_of_date") == F.lit(previous)).select(
            "reference_month", "subsidiary", "monthly_gmv", "purchases")
        parts = before.unionByName(_close_parts(opened, 1)).unionByName(_close_parts(replaced, -1))
    close = (parts.groupBy("reference_month", "subsidiary")
             .agg(exact_sum("monthly_gmv").alias("monthly_gmv"), F.sum("purchases").alias("purchases"))
             .where(F.col("purchases") > 0)
             .withColumn("created_at", F.lit(created_at or now()).cast("timestamp_ntz")))
    replace_partition(close.coalesce(1), paths.monthly, "as_of_date", day)
    mark_done(spark, paths, "monthly", day)


def run_day(spark: SparkSession, paths: LakePaths, day, created_at: dt.datetime | None = None) -> None:
    """Process one landing day: history merge, snapshot slice, monthly close.

    The merge and the close read the state table and the days since it was
    written, not the history (plus a full close when no reusable previous
    close exists, e.g. on the first run).
    """
    day = parse_day(day)
    stamp = created_at or now()
    keep_state(spark, paths, day - dt.timedelta(days=1))
    history_step(spark, paths, day, stamp)
    snapshot_step(spark, paths, day)
    monthly_step(spark, paths, day, stamp)


def run_range(spark: SparkSession, paths: LakePaths, start=None, end=None,
              today: dt.date | None = None) -> DataFrame:
    """Run every day from start to end in ascending order; returns the history.

    A missing bound defaults to yesterday; end before start raises.
    """
    for day in day_spine(start, end, today):
        run_day(spark, paths, day)
    return read_history(spark, paths)


def complete_days(done: dict[str, dict[dt.date, dt.datetime]]) -> set[dt.date]:
    """Days done in all three tables since the history last changed.

    A snapshot depends on the versions of its day, a close on those of all
    days up to its own.
    """
    complete, changed, never = set(), dt.datetime.min, dt.datetime.min
    for day, at in sorted(done["history"].items()):
        changed = max(changed, at)
        if done["snapshot"].get(day, never) >= at and done["monthly"].get(day, never) >= changed:
            complete.add(day)
    return complete


def resume_range(spark: SparkSession, paths: LakePaths, start, end) -> DataFrame:
    """Finish an interrupted range, or refresh it after a rebuild of its history.

    Runs the incomplete days in order. Where the history is already merged,
    only the snapshot and the close are written again.
    """
    done = last_done(spark, paths)
    complete = complete_days(done)
    for day in day_spine(start, end):
        if day in complete:
            continue
        if day not in done["history"]:
            history_step(spark, paths, day)
        snapshot_step(spark, paths, day, keep_stored=day not in done["snapshot"])
        monthly_step(spark, paths, day)
    return read_history(spark, paths)


def rebuild_history_from(spark: SparkSession, paths: LakePaths, start, purchases: DataFrame,
                         items: DataFrame, extras: DataFrame,
                         created_at: dt.datetime | None = None) -> DataFrame:
    """Recompute every built version from ``start`` on; keep those before it and all delivered ones.

    The state open on ``start`` is reopened (it seeds the rebuild) and the
    events of landing days on or after ``start`` are layered on top, all
    days at once. Only history partitions from ``start`` on are replaced;
    partitions from ``start`` on that get no version are emptied.
    ``resume_range`` then refreshes the snapshots and closes.
    """
    start = parse_day(start)
    refuse_compacted(spark, paths, start)
    stored = deciding_rows(spark, paths, start - dt.timedelta(days=1))
    seed = stored.where(F.col("delivered") | (F.col("valid_from") < F.lit(start)))
    # Only purchases with events get new versions, so the others are left out before the shuffle.
    changed = [usable_events(log, start=start).select("purchase_id") for log in (purchases, items, extras)]
    seed = possibly_among(seed, reduce(DataFrame.unionByName, changed), "purchase_id")
    # Seeds aren't written again, so what they don't hand on is not shuffled.
    seed = seed.withColumns({c: F.lit(None).cast(seed.schema[c].dataType) for c in ("valid_to", "item_gmv", "hash_diff")})
    versions = build_versions(seed, purchases, items, extras, start=start)
    built = storage_rows(versions.where(F.col("_phase") == 1), created_at or now())
    before = partition_files(spark, layer(paths, False), "valid_from")
    replace_partitions(dealt_by_day(built), paths.history, HISTORY_PARTITIONS)
    after = partition_files(spark, layer(paths, False), "valid_from")
    touched = sorted(d for d in after if parse_day(d) >= start)
    empty = spark.createDataFrame([], T.StructType([f for f in HISTORY_TABLE.fields if f.name != "valid_from"]))
    for day in touched:
        if after[day] == before.get(day):
            replace_partition(empty, layer(paths, False), "valid_from", day)
    if touched:
        mark_done_days(spark, paths, "history", touched)
    return read_history(spark, paths)
