"""GMV and history reports over a type-2 history.

All reports take a history frame with the library's history columns. They
aggregate with map-side combining (the hot producer and the few
subsidiaries collapse before any shuffle) and use windows only over
already-aggregated rows or per purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.functions.days import reference_month
from gmvlake.functions.hashing import row_hash
from gmvlake.functions.money import exact_sum
from gmvlake.operators.history import expand_as_of, totals_as_of, version_order
from gmvlake.sources.schemas import STATE_COLUMNS

APPROVED = "APROVADA"
CANCELLED = "CANCELADA"
REFUNDED = "REEMBOLSADA"
STARTED = "INICIADA"


def current_versions(history: DataFrame, status: str | None = None) -> DataFrame:
    """Current versions, optionally of one status (exact, case-sensitive)."""
    out = history.where(F.col("is_current"))
    if status is not None:
        out = out.where(F.col("purchase_status") == F.lit(status))
    return out


def current_state(history: DataFrame, status: str | None = None) -> DataFrame:
    """Current version of each purchase in the state columns."""
    return current_versions(history, status).select(*STATE_COLUMNS)


def purchase_row_hash(history: DataFrame) -> DataFrame:
    """Change-detection hash recomputed from each current version's values."""
    return current_versions(history).select("purchase_id", row_hash().alias("hash_diff"))


def daily_approved_gmv(history: DataFrame) -> DataFrame:
    """GMV per day and subsidiary over current approved versions, newest first."""
    return (current_versions(history, APPROVED)
            .groupBy("transaction_date", "subsidiary")
            .agg(exact_sum("item_gmv").alias("daily_gmv"))
            .orderBy(F.col("transaction_date").desc()))


def gmv_running_total(daily: DataFrame) -> DataFrame:
    """Cumulative daily GMV per subsidiary, ascending by day."""
    w = (Window.partitionBy("subsidiary").orderBy("transaction_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("subsidiary", "transaction_date", "daily_gmv",
                        F.sum("daily_gmv").over(w).alias("running_gmv"))


def monthly_gmv_current(history: DataFrame) -> DataFrame:
    """GMV and purchase count per month and subsidiary over current versions."""
    return (current_versions(history)
            .groupBy(reference_month("transaction_date").alias("reference_month"), "subsidiary")
            .agg(exact_sum("item_gmv").alias("monthly_gmv"), F.count(F.lit(1)).alias("purchases")))


def closes_as_of(versions: DataFrame, days: list[dt.date]) -> DataFrame:
    """Monthly GMV closes for several as-of days in one pass.

    ``versions`` must carry ``_next_from`` (the next version's valid_from).
    A purchase's state on day X is its version with the greatest
    valid_from on or before X, which is the version whose
    [valid_from, _next_from) holds X. Columns: as_of_date,
    reference_month, subsidiary, monthly_gmv.
    """
    rows = versions.select("valid_from", "_next_from", "subsidiary", "item_gmv",
                           reference_month("transaction_date").alias("reference_month"))
    return totals_as_of(rows, days, ["reference_month", "subsidiary"], "item_gmv", "valid_from", "_next_from",
                        "as_of_date").withColumnRenamed("total", "monthly_gmv")


def monthly_close_rows(state: DataFrame, as_of: dt.date) -> DataFrame:
    """One close from purchase state: GMV per month and subsidiary on ``as_of``."""
    return (state.groupBy(reference_month("transaction_date").alias("reference_month"), "subsidiary")
            .agg(exact_sum("item_gmv").alias("monthly_gmv"))
            .withColumn("as_of_date", F.lit(as_of)))


def gmv_restatements(closes: DataFrame, a: dt.date, b: dt.date) -> DataFrame:
    """Change of each month's GMV per subsidiary between closes ``a`` and ``b``, wherever there is one."""
    # One aggregation over both closes instead of a self full-outer join:
    # NULL subsidiary groups naturally and nothing is shuffled twice.
    pair = closes.where(F.col("as_of_date").isin(a, b))
    amount = F.col("monthly_gmv").try_cast("decimal(28,6)")
    out = pair.groupBy("reference_month", "subsidiary").agg(
        *(F.coalesce(F.sum(F.when(F.col("as_of_date") == F.lit(day), amount)), F.lit(0)).alias(name)
          for name, day in (("gmv_a", a), ("gmv_b", b))))
    changed = out.withColumn("change", F.col("gmv_b") - F.col("gmv_a")).where(F.col("change") != 0)
    return changed.withColumns({c: F.col(c).cast("double") for c in ("gmv_a", "gmv_b", "change")})


def gmv_change_causes(versions: DataFrame, a: dt.date, b: dt.date) -> DataFrame:
    """Why each month's GMV per subsidiary changed from the close on ``a`` to the later one on ``b``.

    ``versions`` is as for ``closes_as_of``. Each changed purchase has one cause, the first that holds: it is
    'new', its 'month' or its 'subsidiary' differs, or its 'amount' (in cents). What it held on ``a`` is
    taken from its old group, and what it holds on ``b`` is added to the new one.
    """
    held = lambda day: (F.col("valid_from") <= F.lit(day)) & (F.col("_next_from").isNull() | (F.col("_next_from") > F.lit(day)))
    group = F.struct(reference_month("transaction_date").alias("reference_month"), "subsidiary",
                     F.coalesce(F.col("item_gmv").try_cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)")).alias("amount"))
    states = versions.where(held(a) | held(b)).groupBy("purchase_id").agg(
        F.max(F.when(held(a), group)).alias("a"), F.max(F.when(held(b), group)).alias("b"))
    differs = lambda name: ~F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    cause = (F.when(F.col("a").isNull(), "new").when(differs("reference_month"), "month")
             .when(differs("subsidiary"), "subsidiary").when(differs("amount"), "amount"))
    entry = lambda side, change: F.struct(f"{side}.reference_month", f"{side}.subsidiary", change.cast("decimal(28,2)").alias("change"))
    moved = F.array(entry("a", -F.col("a.amount")), entry("b", F.col("b.amount")))
    stayed = F.array(entry("b", F.col("b.amount") - F.coalesce("a.amount", F.lit(0))))
    return (states.withColumn("cause", cause).where("cause is not null")
            .select("cause", F.inline(F.when(F.col("cause").isin("month", "subsidiary"), moved).otherwise(stayed)))
            .groupBy("reference_month", "subsidiary", "cause")  # a purchase has one row in a group
            .agg(F.sum("change").cast("decimal(28,2)").alias("change"), F.count("*").alias("purchases")))


def subsidiary_totals(closes: DataFrame, all_closes: bool = False) -> DataFrame:
    """Total monthly GMV per subsidiary from the latest close, or from all.

    With ``all_closes`` every stored close is summed, so a purchase counts
    once per close.
    """
    rows = closes
    if not all_closes:
        latest = closes.agg(F.max("as_of_date").alias("latest"))
        rows = closes.join(F.broadcast(latest), F.col("as_of_date") == F.col("latest"), "left_semi")
    return rows.groupBy("subsidiary").agg(F.sum("monthly_gmv").alias("total_gmv"))


def version_counts(history: DataFrame) -> DataFrame:
    """Number of rows per value of ``is_current``."""
    return history.groupBy("is_current").agg(F.count(F.lit(1)).alias("rows"))


def history_preview(history: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows smallest by (purchase_id as text, valid_from)."""
    return history.orderBy(F.col("purchase_id").cast("string").asc_nulls_first(),
                           F.col("valid_from").asc_nulls_first()).limit(n)


def history_analysis(history: DataFrame) -> DataFrame:
    """History plus reference month and a per-purchase-day line number.

    ``line`` numbers the versions sharing (purchase_id, transaction_date)
    from 1, latest valid_from first. No row is filtered.
    """
    w = Window.partitionBy("purchase_id", "transaction_date").orderBy(F.col("valid_from").desc())
    return history.select(
        F.row_number().over(w).alias("line"),
        reference_month("transaction_date").alias("reference_month"),
        "purchase_id", "transaction_date", "subsidiary", "purchase_status", "buyer_id",
        "item_quantity", "unit_price", "item_gmv", "valid_from", "valid_to", "is_current",
    )


def history_as_of_days(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each purchase's version valid on each day: valid_from <= X < valid_to."""
    expanded = expand_as_of(history, days, start="valid_from", end="valid_to", name="as_of")
    return expanded.select("as_of", "purchase_id", "valid_from", *STATE_COLUMNS[1:])


def producer_monthly_gmv(history: DataFrame) -> DataFrame:
    """Approved GMV and purchase count per producer and month."""
    return (current_versions(history, APPROVED)
            .groupBy("producer_id", reference_month("transaction_date").alias("reference_month"))
            .agg(F.sum("item_gmv").alias("gmv"), F.count(F.lit(1)).alias("purchases")))


def top_producers_by_month(monthly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` producers with the highest GMV in each month."""
    w = Window.partitionBy("reference_month").orderBy(F.col("gmv").desc_nulls_last(),
                                                      F.col("producer_id").asc())
    ranked = monthly.where(F.col("producer_id").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("reference_month", "producer_id", "gmv", "rank")


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions of a purchase."""
    w = Window.partitionBy("purchase_id").orderBy(*version_order(history))
    pairs = history.select("purchase_id",
                           F.lag("purchase_status").over(w).alias("from_status"),
                           F.col("purchase_status").alias("to_status"),
                           F.lag("valid_from").over(w).alias("prev_from"))
    moves = pairs.where(F.col("prev_from").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("purchase_id").alias("purchases"))


def subsidiary_switches(history: DataFrame) -> DataFrame:
    """Purchases whose non-NULL subsidiary changed between consecutive versions."""
    w = Window.partitionBy("purchase_id").orderBy(*version_order(history))
    prev = F.lag("subsidiary").over(w)
    marked = history.select(
        "purchase_id", "valid_from", "subsidiary",
        (prev.isNotNull() & F.col("subsidiary").isNotNull() & (prev != F.col("subsidiary"))).alias("switch"))
    known = F.when(F.col("subsidiary").isNotNull(), F.struct("valid_from", "subsidiary"))
    out = marked.groupBy("purchase_id").agg(
        F.sum(F.col("switch").cast("bigint")).alias("switches"),
        F.min(known).alias("first"),
        F.max(known).alias("last"))
    return out.where(F.col("switches") >= 1).select(
        "purchase_id", "switches",
        F.col("first.subsidiary").alias("first_subsidiary"),
        F.col("last.subsidiary").alias("last_subsidiary"))


def refund_rate_by_producer(history: DataFrame) -> DataFrame:
    """Share of each producer's once-approved purchases now refunded.

    Approved: any version approved. Refunded: the current version is
    refunded. The producer is the current version's.
    """
    per_purchase = history.groupBy("purchase_id").agg(
        F.max((F.col("purchase_status") == F.lit(APPROVED)).cast("int")).alias("ever_approved"),
        F.max(F.when(F.col("is_current"), F.struct(
            F.lit(1).alias("present"), "producer_id",
            (F.col("purchase_status") == F.lit(REFUNDED)).alias("refunded")))).alias("cur"))
    approved = per_purchase.where((F.col("ever_approved") == 1) & F.col("cur").isNotNull())
    out = approved.groupBy(F.col("cur.producer_id").alias("producer_id")).agg(
        F.count(F.lit(1)).alias("approved"),
        F.sum(F.col("cur.refunded").cast("bigint")).alias("refunded"))
    return out.withColumn("rate", F.col("refunded") / F.col("approved"))


def release_lag_by_producer(history: DataFrame) -> DataFrame:
    """Hours from order to release per producer, over current released purchases."""
    cur = current_versions(history).where(F.col("order_date").isNotNull() & F.col("release_date").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("release_date")) / F.lit(3_600_000_000.0)
    return cur.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"))


def buyer_repeat_purchases(history: DataFrame) -> DataFrame:
    """Buyers with two or more purchases, their count and approved GMV."""
    cur = current_versions(history).where(F.col("buyer_id").isNotNull())
    out = cur.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("purchase_status") == F.lit(APPROVED), F.col("item_gmv"))),
                   F.lit(0.0)).alias("approved_gmv"),
        F.min("order_date").alias("first_order"))
    return out.where(F.col("purchases") >= 2)


def daily_purchase_funnel(history: DataFrame) -> DataFrame:
    """Per order day: purchases opened and how many are now in each status."""
    cur = current_versions(history).where(F.col("order_date").isNotNull())
    status = F.col("purchase_status")

    def count_of(value: str):
        return F.count(F.when(status == F.lit(value), F.lit(1)))

    out = cur.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("opened"),
        count_of(APPROVED).alias("approved"),
        count_of(CANCELLED).alias("cancelled"),
        count_of(REFUNDED).alias("refunded"),
        count_of(STARTED).alias("started"))
    return out.withColumn(
        "other", F.col("opened") - F.col("approved") - F.col("cancelled") - F.col("refunded") - F.col("started"))


def fact_purchase_rows(history: DataFrame) -> DataFrame:
    """Rows of the typed fact_purchase serving table from current versions.

    Only purchases whose id is all digits and fits a bigint; money rounded
    half up to cents.
    """
    number = F.col("purchase_id").try_cast("bigint")
    cur = current_versions(history).where(F.col("purchase_id").rlike("^[0-9]+$") & number.isNotNull())
    price = F.col("unit_price").cast("decimal(18,2)")
    return cur.select(
        F.col("transaction_date"),
        number.alias("purchase_id"),
        "subsidiary",
        F.col("item_quantity").cast("int").alias("item_quantity"),
        price.alias("unit_price"),
        (F.col("item_quantity") * price).cast("decimal(18,2)").alias("item_gmv"),
    )


def daily_gmv(fact: DataFrame) -> DataFrame:
    """GMV per day and subsidiary from fact_purchase, all statuses, ascending."""
    return (fact.groupBy("transaction_date", "subsidiary")
            .agg(F.sum("item_gmv").alias("daily_gmv"))
            .orderBy(F.col("transaction_date").asc_nulls_first(), F.col("subsidiary").asc_nulls_first()))


#: Products of one buyer that are paired by one task.
BASKET = 1000


def products_bought_together(history: DataFrame, basket: int = BASKET) -> DataFrame:
    """Pairs of products that the same buyers bought, with the buyers of both and of each.

    Approved current purchases count, each product once per buyer. The products of a buyer with more than
    ``basket`` of them are dealt into parts, and each two parts are paired on their own.
    """
    bought = (current_versions(history, APPROVED).where(F.col("buyer_id").isNotNull() & F.col("product_id").isNotNull())
              .select("buyer_id", "product_id").distinct())
    large = (bought.groupBy("buyer_id").count().where(F.col("count") > basket)
             .select("buyer_id", F.ceil(F.col("count") / basket).cast("int").alias("parts")))
    dealt = (bought.join(large, "buyer_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("product_id"), "parts").cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    first = dealt.select("buyer_id", F.col("product_id").alias("product_a"), F.col("part").alias("x"), every.alias("y"))
    second = dealt.select("buyer_id", F.col("product_id").alias("product_b"), every.alias("x"), F.col("part").alias("y"))
    pairs = (first.join(second, ["buyer_id", "x", "y"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("buyers")))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"buyers_{side}")), f"product_{side}")
    return pairs.select("product_a", "product_b", "buyers", "buyers_a", "buyers_b")
