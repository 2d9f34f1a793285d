"""Type-2 history of purchases, built set-wise from the change logs.

Rules (one version per change of a purchase's tracked attributes):

* An event counts if ``purchase_id`` and ``transaction_datetime`` are set
  and the first 10 characters of ``transaction_date`` are a valid day (the
  landing day).
* Per log, purchase and landing day the latest event wins (see
  ``operators.latest``).
* Each attribute takes the latest day's non-NULL value, falling back to the
  purchase's stored version with the greatest ``valid_from``; a NULL never
  clears a value. ``prod_item_id`` is the purchase log's, else the stored
  one, else the item log's earliest. ``unit_price`` is the item's
  ``purchase_value``; ``item_gmv`` is quantity times price, NULL read as 0.
* A version opens on each landing day whose tracked attributes (all but
  ``item_gmv``) differ NULL-safely from the prior state; ``valid_from`` is
  that day. ``transaction_date`` is the latest version day with a purchase
  event, else the prior version's, else the first day.
* ``valid_to`` is the next version's ``valid_from``; a version is current
  when it has none. Stored versions are kept and closed by successors; a
  stored version that was already closed with no successor stays closed.
* Events always build on the delivered versions, also when they landed
  earlier. Intervals follow ``valid_from`` alone; on the same day the
  delivered version comes first.

Plan shape: the three logs are unioned and aggregated once per (purchase,
landing day) with map-side combining, so a hot purchase is split by day
before it is shuffled and reaches the per-purchase windows as at most one
row per landing day. Everything after that (fill-forward, change detection,
``transaction_date`` and ``valid_to``) runs as window functions over one
hash partitioning on ``purchase_id`` and one sort, with no joins.

Storage: a history table holds versions partitioned by ``valid_from``. A
version is written once and never rewritten; closing is derived on read
(``resolve``). ``valid_to`` is stored only for delivered versions closed
without a successor. ``delivered`` marks versions that came from elsewhere:
events can't recreate them, so no run replaces them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.functions.days import parse_day
from gmvlake.functions.hashing import TRACKED, restore_hash, row_hash, strip_hash
from gmvlake.functions.money import item_gmv_zero_filled
from gmvlake.operators.latest import tagged_winners
from gmvlake.operators.state import EXTRA_TIES, ITEM_TIES, PURCHASE_TIES, usable_events
from gmvlake.sources.schemas import HISTORY_COLUMNS, HISTORY_TABLE, STATE_COLUMNS

# Attributes filled forward from the logs, with the log that carries them.
FILLED = {
    "buyer_id": "p", "producer_id": "p", "purchase_status": "p",
    "release_date": "p", "order_date": "p",
    "product_id": "i", "item_quantity": "i", "unit_price": "i",
    "subsidiary": "e",
}

_ITEM_FIELD = {"unit_price": "purchase_value"}

_P_PAYLOAD = ["buyer_id", "producer_id", "prod_item_id", "purchase_status", "release_date", "order_date"]
_I_PAYLOAD = ["prod_item_id", "product_id", "item_quantity", "purchase_value"]
_E_PAYLOAD = ["subsidiary"]


def day_winners(purchases: DataFrame, items: DataFrame, extras: DataFrame,
                end: dt.date | None = None, start: dt.date | None = None) -> DataFrame:
    """Winning event per log, purchase and landing day, flattened.

    Columns: purchase_id, day, has_p, has_i, has_e, the filled attributes,
    ``p_pid`` and ``i_pid`` (each log's ``prod_item_id``).
    """
    w = tagged_winners({
        "p": (usable_events(purchases, end, start), PURCHASE_TIES, _P_PAYLOAD),
        "i": (usable_events(items, end, start), ITEM_TIES, _I_PAYLOAD),
        "e": (usable_events(extras, end, start), EXTRA_TIES, _E_PAYLOAD),
    }, ["purchase_id", "day"])
    attrs = [F.col(f"{src}.{_ITEM_FIELD.get(a, a)}").alias(a) for a, src in FILLED.items()]
    return w.select(
        "purchase_id", "day",
        F.col("p").isNotNull().alias("has_p"),
        F.col("i").isNotNull().alias("has_i"),
        F.col("e").isNotNull().alias("has_e"),
        *attrs,
        F.col("p.prod_item_id").alias("p_pid"),
        F.col("i.prod_item_id").alias("i_pid"),
    )


def _differs(new: dict[str, Column], old: dict[str, Column]) -> Column:
    """True when any tracked attribute differs, NULL-safely."""
    return reduce(or_, [~new[a].eqNullSafe(old[a]) for a in TRACKED])


# Columns only stored versions carry, with their types.
_STORED_ONLY = {"s_pid": "string", "s_td": "date", "s_valid_to": "date", "s_gmv": "double", "s_hash": "string"}


def _stored_rows(stored: DataFrame) -> DataFrame:
    """Delivered or previously built versions as rows of the version frame."""
    return stored.select(
        "purchase_id",
        F.col("valid_from").alias("day"),
        F.lit(0).alias("phase"),
        (F.when(F.col("delivered"), 0).otherwise(1) if "delivered" in stored.columns else F.lit(0)).alias("turn"),
        *[F.col(a) for a in FILLED],
        F.col("prod_item_id").alias("s_pid"),
        F.col("transaction_date").alias("s_td"),
        F.col("valid_to").alias("s_valid_to"),
        F.col("item_gmv").alias("s_gmv"),
        F.col("hash_diff").alias("s_hash"),
    )


def build_versions(stored: DataFrame | None, purchases: DataFrame, items: DataFrame,
                   extras: DataFrame, end=None, start=None) -> DataFrame:
    """History with helper columns, before the final projection.

    ``stored`` holds versions (history columns, ``valid_to`` as stored) that
    seed the state (with a ``delivered`` column, built ones come after the
    delivered); events on landing days in [start, end] are layered on top. Extra columns: ``_phase`` (0 stored, 1 built), ``_next_from`` (the
    next version's valid_from), ``_raw_valid_to`` (valid_to as stored, NULL
    for built versions), ``has_p``, ``has_i``, ``has_e``.
    """
    end = parse_day(end) if end is not None else None
    start = parse_day(start) if start is not None else None
    events = day_winners(purchases, items, extras, end, start).withColumns({"phase": F.lit(1), "turn": F.lit(2)})
    if stored is None:
        rows = events.select("*", *[F.lit(None).cast(t).alias(c) for c, t in _STORED_ONLY.items()])
    else:
        rows = events.unionByName(_stored_rows(stored), allowMissingColumns=True)

    key = Window.partitionBy("purchase_id")
    ordered = key.orderBy("turn", "day")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    phase = F.col("phase")

    # Stored rows equal in (purchase_id, valid_from) are copies: keep one.
    copy = F.coalesce((phase == 0) & (F.lag("turn").over(ordered) == F.col("turn"))
                      & (F.lag("day").over(ordered) == F.col("day")), F.lit(False))
    rows = rows.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")

    # The seed is the last stored version: the stored row not followed by another.
    rows = rows.withColumn(
        "is_seed", (phase == 0) & (F.coalesce(F.lead("phase").over(ordered), F.lit(1)) == 1))
    feeds = (phase == 1) | F.col("is_seed")
    filled = {a: F.last(F.when(feeds, F.col(a)), ignorenulls=True).over(running) for a in FILLED}
    filled["prod_item_id"] = F.coalesce(
        F.last("p_pid", ignorenulls=True).over(running),
        F.last(F.when(F.col("is_seed"), F.col("s_pid")), ignorenulls=True).over(running),
        F.first("i_pid", ignorenulls=True).over(running),
    )
    rows = rows.select("*", *[expr.alias(f"f_{a}") for a, expr in filled.items()])

    now = {a: F.col(f"f_{a}") for a in TRACKED}
    before = {a: F.lag(f"f_{a}").over(ordered) for a in TRACKED}
    first_row = F.lag("phase").over(ordered).isNull()
    rows = rows.withColumn("opened", (phase == 1) & (first_row | _differs(now, before)))
    versions = rows.where((phase == 0) | F.col("opened"))

    td_candidate = F.when(phase == 1, F.when(F.col("has_p"), F.col("day"))).when(
        F.col("is_seed"), F.col("s_td"))
    first_built_day = F.first(F.when(phase == 1, F.col("day")), ignorenulls=True).over(running)
    versions = versions.select(
        "*",
        F.coalesce(F.last(td_candidate, ignorenulls=True).over(running), first_built_day).alias("b_td"),
        F.lead("day").over(key.orderBy("day", "turn")).alias("_next_from"),
    )

    built = phase == 1

    def pick(built_value: Column, stored_value: Column) -> Column:
        return F.when(built, built_value).otherwise(stored_value)

    valid_to = F.coalesce(F.col("_next_from"), F.when(~built, F.col("s_valid_to")))
    attrs = {a: pick(F.col(f"f_{a}"), F.col(a)) for a in FILLED}
    attrs["prod_item_id"] = pick(F.col("f_prod_item_id"), F.col("s_pid"))
    gmv = pick(item_gmv_zero_filled("f_item_quantity", "f_unit_price"), F.col("s_gmv"))
    digest = pick(row_hash({a: F.col(f"f_{a}") for a in TRACKED}), F.col("s_hash"))
    return versions.select(
        "purchase_id",
        F.col("day").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        pick(F.col("b_td"), F.col("s_td")).alias("transaction_date"),
        *[attrs[a].alias(a) for a in ["buyer_id", "producer_id", "prod_item_id", "product_id",
                                      "subsidiary", "purchase_status", "release_date",
                                      "order_date", "item_quantity", "unit_price"]],
        gmv.alias("item_gmv"),
        digest.alias("hash_diff"),
        F.col("phase").alias("_phase"),
        "_next_from",
        F.when(~built, F.col("s_valid_to")).alias("_raw_valid_to"),
        F.coalesce("has_p", F.lit(False)).alias("has_p"),
        F.coalesce("has_i", F.lit(False)).alias("has_i"),
        F.coalesce("has_e", F.lit(False)).alias("has_e"),
    )


def backfill(stored: DataFrame | None, purchases: DataFrame, items: DataFrame,
             extras: DataFrame, end=None, start=None) -> DataFrame:
    """Full type-2 history in one job, in the library's history columns."""
    return build_versions(stored, purchases, items, extras, end, start).select(*HISTORY_COLUMNS)


def storage_rows(versions: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Versions in the stored-table form (``valid_to`` only where stored).

    Those that ``build_versions`` took over as they were are ``delivered``.
    """
    raw = F.col("_raw_valid_to") if "_raw_valid_to" in versions.columns else F.col("valid_to")
    cols = []
    for field in HISTORY_TABLE.fields:
        if field.name == "valid_to":
            cols.append(raw.cast("date").alias("valid_to"))
        elif field.name == "created_at":
            cols.append(F.lit(created_at).cast(field.dataType).alias("created_at"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    delivered = F.col("_phase") == 0 if "_phase" in versions.columns else F.lit(False)
    return versions.select(*cols, delivered.alias("delivered"))


def version_order(history: DataFrame) -> list[Column]:
    """The order of a purchase's versions in time.

    A delivered version and one built on the same day share ``valid_from``. The delivered one comes first:
    stored tables mark it, elsewhere it is the one that was closed on that day.
    """
    if "delivered" in history.columns:
        return [F.col("valid_from"), ~F.col("delivered")]
    return [F.col("valid_from"), F.col("valid_to").isNull(), F.col("valid_to")]


def resolve(stored: DataFrame) -> DataFrame:
    """History columns from stored versions: close each by its successor."""
    ordered = Window.partitionBy("purchase_id").orderBy(*version_order(stored))
    valid_to = F.coalesce(F.lead("valid_from").over(ordered), F.col("valid_to"))
    kept = [c for c in stored.columns if c in HISTORY_COLUMNS or c == "delivered"]
    out = restore_hash(strip_hash(stored.select(kept)).withColumn("valid_to", valid_to))
    return out.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def latest_versions(history: DataFrame, built_last: bool = False) -> DataFrame:
    """Each purchase's version with the greatest ``valid_from``.

    With ``built_last`` any built version outranks the delivered ones: the
    state that further events build on.

    An aggregation (``max`` over a struct led by valid_from), so it combines
    on the map side and is not hurt by purchases with many versions.
    """
    cols = [c for c in history.columns if c != "purchase_id"]
    best = history.groupBy("purchase_id").agg(F.max(_ranked(history, cols, built_last)).alias("m"))
    return best.select("purchase_id", *[F.col(f"m.row.{c}").alias(c) for c in cols]).select(
        "purchase_id", "valid_from", *[c for c in cols if c != "valid_from"])


def _ranked(history: DataFrame, cols: list[str], built_last: bool) -> Column:
    """A row as a struct that compares by the order of versions."""
    order = version_order(history)[::-1 if built_last else 1]
    return F.struct(*[c.alias(f"o{n}") for n, c in enumerate(order)], F.struct(*cols).alias("row"))


def deciding_versions(stored: DataFrame) -> DataFrame:
    """Of each purchase the latest stored version, and the one that further events build on if that is another."""
    packed = strip_hash(stored)
    row = F.struct("valid_from", F.struct(*[c for c in packed.columns if c != "purchase_id"]).alias("row"))
    # Each row is shuffled once: it is either delivered or built.
    best = packed.groupBy("purchase_id").agg(F.max(F.when(F.col("delivered"), row)).alias("old"), F.max(F.when(~F.col("delivered"), row)).alias("new"))
    replaced = F.col("new").isNotNull() & ~F.coalesce(F.col("old.valid_from") > F.col("new.valid_from"), F.lit(False))
    rows = F.filter(F.array(F.when(~replaced, F.col("old.row")), F.col("new.row")), lambda r: r.isNotNull())
    return restore_hash(best.select("purchase_id", F.inline(rows))).select(*stored.columns)


def state_of(history: DataFrame) -> DataFrame:
    """Purchase state (no interval) from each purchase's latest version."""
    return latest_versions(history).select(*STATE_COLUMNS)


def merge_day(prior_latest: DataFrame, winners: DataFrame, day) -> DataFrame:
    """Versions opened on ``day`` by that day's winners over the prior state.

    ``prior_latest`` has one row per purchase (its latest version before the
    day); ``winners`` is ``day_winners`` over the day's events. Returns
    history rows (``valid_from`` = day, open) for purchases whose tracked
    attributes changed and for purchases seen for the first time.
    """
    day = parse_day(day)
    prior = prior_latest.select(
        "purchase_id",
        *[F.col(c).alias(f"o_{c}") for c in ["transaction_date", "prod_item_id", *FILLED]],
        F.lit(True).alias("o_exists"),
    )
    joined = winners.join(prior, "purchase_id", "left")
    new = {a: F.coalesce(F.col(a), F.col(f"o_{a}")) for a in FILLED}
    new["prod_item_id"] = F.coalesce(F.col("p_pid"), F.col("o_prod_item_id"), F.col("i_pid"))
    old = {a: F.col(f"o_{a}") for a in TRACKED}
    opened = F.col("o_exists").isNull() | _differs(new, old)
    td = F.when(F.col("has_p"), F.lit(day)).otherwise(F.coalesce(F.col("o_transaction_date"), F.lit(day)))
    out = joined.where(opened).select(
        "purchase_id",
        F.lit(day).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        td.alias("transaction_date"),
        *[new[a].alias(a) for a in ["buyer_id", "producer_id", "prod_item_id", "product_id",
                                    "subsidiary", "purchase_status", "release_date",
                                    "order_date", "item_quantity", "unit_price"]],
        item_gmv_zero_filled(new["item_quantity"], new["unit_price"]).alias("item_gmv"),
        row_hash(new).alias("hash_diff"),
        "has_p", "has_i", "has_e",
    )
    return out


def expand_as_of(versions: DataFrame, days: list[dt.date], start: str = "valid_from",
                 end: str = "valid_to", name: str = "as_of") -> DataFrame:
    """One row per (as-of day, version) whose interval [start, end) holds it.

    The days ride along as one literal array and each version keeps the days
    it covers, so the expansion is a per-row ``explode`` with no join and
    no shuffle.
    """
    days = sorted({parse_day(d) for d in days})
    if not days:
        return versions.withColumn(name, F.lit(None).cast("date")).where(F.lit(False))
    listed = F.split(F.lit(",".join(d.isoformat() for d in days)), ",").cast("array<date>")
    covered = F.filter(listed, lambda x: (x >= F.col(start)) & (F.col(end).isNull() | (x < F.col(end))))
    return versions.withColumn(name, F.explode(covered))


def totals_as_of(rows: DataFrame, days: list[dt.date], keys: list[str], amount: str,
                 start: str, end: str, name: str) -> DataFrame:
    """Sum of ``amount`` per ``keys`` over the rows whose [start, end) holds each day.

    A row adds its amount on ``start`` and takes it back on ``end``. These
    changes are summed per day before the running total, so only totals, never
    rows, are repeated for each day. Columns: ``keys``, ``name`` and ``total``,
    NULL if all amounts are; a group without rows on a day is left out.
    """
    money = F.col(amount).try_cast("decimal(28,6)")
    known = money.isNotNull().cast("int")
    changes = F.array(
        F.struct(F.col(start).alias("day"), money.alias("amount"), F.lit(1).alias("rows"), known.alias("known")),
        F.struct(F.col(end).alias("day"), (-money).alias("amount"), F.lit(-1).alias("rows"), (-known).alias("known")))
    daily = (rows.where(F.col(start).isNotNull()).select(*keys, F.explode(changes).alias("change"))
             .where(F.col("change.day").isNotNull()).groupBy(*keys, F.col("change.day").alias("_day"))
             .agg(*[F.sum(f"change.{c}").alias(c) for c in ("amount", "rows", "known")]))
    ordered = Window.partitionBy(*keys).orderBy("_day")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select(
        *keys, "_day", F.lead("_day").over(ordered).alias("_next_day"), F.sum("rows").over(running).alias("rows"),
        F.when(F.sum("known").over(running) > 0, F.sum("amount").over(running)).cast("double").alias("total"))
    return expand_as_of(totals.where(F.col("rows") > 0), days, "_day", "_next_day", name).select(*keys, name, "total")


def repaired(history: DataFrame) -> DataFrame:
    """A delivered history that keeps the type-2 rules, in the library's history columns.

    Hashes are computed anew. A version whose hash equals that of the one before it is dropped; each
    remaining one lasts until the next, and the last one is open. Other values stay as delivered.
    """
    ordered = Window.partitionBy("purchase_id").orderBy("valid_from")
    hashed = history.withColumn("hash_diff", row_hash())
    changed = hashed.withColumn("_before", F.lag("hash_diff").over(ordered)).where(~F.col("_before").eqNullSafe(F.col("hash_diff")))
    until = changed.withColumn("valid_to", F.lead("valid_from").over(ordered))
    return until.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)
