"""Reference SQL (DuckDB dialect) stating what the history queries return.

These statements are independent restatements of the rules, written
row-by-row with window functions over the raw tables registered as views
under their own names. Tests run them in DuckDB over the same Parquet files
and compare with the Spark jobs. The history ones are templates: ``{bound}``
is a predicate over a landing ``day`` that restricts the events used.
"""

from __future__ import annotations

# Landing day of a log row: first 10 characters when they form a valid date.
_DAY = ("CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "THEN CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) END")


def _winners(table: str, columns: list[str]) -> str:
    ties = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in columns)
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY purchase_id, day
                                   ORDER BY transaction_datetime DESC, {ties}) AS rn
      FROM (SELECT *, {_DAY} AS day FROM {table}
            WHERE purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL)
      WHERE day IS NOT NULL AND ({{bound}})
    ) WHERE rn = 1"""


_P_COLS = ["purchase_id", "buyer_id", "producer_id", "product_id", "prod_item_id", "release_date",
           "order_date", "transaction_datetime", "purchase_status", "transaction_date"]
_I_COLS = ["purchase_id", "product_id", "prod_item_id", "item_quantity", "purchase_value",
           "transaction_datetime", "transaction_date"]
_E_COLS = ["purchase_id", "subsidiary", "transaction_datetime", "transaction_date"]

_FILLED = ["buyer_id", "producer_id", "purchase_status", "release_date", "order_date",
           "product_id", "item_quantity", "unit_price", "subsidiary"]
_TRACKED = ["prod_item_id", "order_date", "release_date", "purchase_status", "buyer_id",
            "producer_id", "product_id", "subsidiary", "item_quantity", "unit_price"]


def _render(c: str) -> str:
    if c in ("order_date", "release_date"):
        return f"strftime(f_{c}, '%Y-%m-%d %H:%M:%S')"
    if c == "unit_price":
        return f"CAST(CAST(f_{c} AS DECIMAL(18,2)) AS VARCHAR)"
    return f"CAST(f_{c} AS VARCHAR)"


_FILL = ",\n        ".join(
    f"last_value(CASE WHEN phase = 1 OR is_seed THEN {a} END IGNORE NULLS) OVER r AS f_{a}" for a in _FILLED)
_CHANGED = " OR ".join(f"f_{a} IS DISTINCT FROM lag(f_{a}) OVER w" for a in _TRACKED)
_HASH = "sha256(concat_ws('||', " + ", ".join(f"coalesce({_render(a)}, '')" for a in _TRACKED) + "))"

# Full history from the delivered history and the three logs; {bound}
# restricts the landing days used.
BACKFILL_HISTORY_SQL = f"""
WITH pw AS ({_winners('purchase_events', _P_COLS)}),
iw AS ({_winners('product_item_events', _I_COLS)}),
ew AS ({_winners('extra_info_events', _E_COLS)}),
kd AS (SELECT purchase_id, day FROM pw UNION SELECT purchase_id, day FROM iw
       UNION SELECT purchase_id, day FROM ew),
ev AS (
  SELECT kd.purchase_id, kd.day, 1 AS phase,
         pw.purchase_id IS NOT NULL AS has_p, iw.purchase_id IS NOT NULL AS has_i,
         ew.purchase_id IS NOT NULL AS has_e,
         pw.buyer_id, pw.producer_id, pw.purchase_status, pw.release_date, pw.order_date,
         iw.product_id, iw.item_quantity, iw.purchase_value AS unit_price, ew.subsidiary,
         pw.prod_item_id AS p_pid, iw.prod_item_id AS i_pid,
         CAST(NULL AS VARCHAR) AS s_pid, CAST(NULL AS DATE) AS s_td, CAST(NULL AS DATE) AS s_valid_to,
         CAST(NULL AS DOUBLE) AS s_gmv, CAST(NULL AS VARCHAR) AS s_hash
  FROM kd LEFT JOIN pw USING (purchase_id, day) LEFT JOIN iw USING (purchase_id, day)
          LEFT JOIN ew USING (purchase_id, day)),
st AS (
  SELECT purchase_id, valid_from AS day, 0 AS phase, false AS has_p, false AS has_i, false AS has_e,
         buyer_id, producer_id, purchase_status, release_date, order_date, product_id,
         item_quantity, unit_price, subsidiary, CAST(NULL AS VARCHAR) AS p_pid,
         CAST(NULL AS VARCHAR) AS i_pid, prod_item_id AS s_pid, transaction_date AS s_td,
         valid_to AS s_valid_to, item_gmv AS s_gmv, hash_diff AS s_hash
  FROM purchase_history
  QUALIFY row_number() OVER (PARTITION BY purchase_id, valid_from) = 1),
u AS (SELECT * FROM ev UNION ALL SELECT * FROM st),
u1 AS (SELECT *, phase = 0 AND coalesce(lead(phase) OVER w, 1) = 1 AS is_seed FROM u
       WINDOW w AS (PARTITION BY purchase_id ORDER BY phase, day)),
u2 AS (
  SELECT *,
        {_FILL},
        coalesce(last_value(p_pid IGNORE NULLS) OVER r,
                 last_value(CASE WHEN is_seed THEN s_pid END IGNORE NULLS) OVER r,
                 first_value(i_pid IGNORE NULLS) OVER r) AS f_prod_item_id
  FROM u1
  WINDOW r AS (PARTITION BY purchase_id ORDER BY phase, day
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
u3 AS (SELECT *, phase = 1 AND (lag(phase) OVER w IS NULL OR {_CHANGED}) AS opened FROM u2
       WINDOW w AS (PARTITION BY purchase_id ORDER BY phase, day)),
v AS (
  SELECT *,
    coalesce(last_value(CASE WHEN phase = 1 THEN (CASE WHEN has_p THEN day END)
                             WHEN is_seed THEN s_td END IGNORE NULLS) OVER r,
             first_value(CASE WHEN phase = 1 THEN day END IGNORE NULLS) OVER r) AS b_td,
    lead(day) OVER w AS next_from
  FROM u3 WHERE phase = 0 OR opened
  WINDOW w AS (PARTITION BY purchase_id ORDER BY phase, day),
         r AS (PARTITION BY purchase_id ORDER BY phase, day
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT purchase_id, day AS valid_from,
       coalesce(next_from, CASE WHEN phase = 0 THEN s_valid_to END) AS valid_to,
       coalesce(next_from, CASE WHEN phase = 0 THEN s_valid_to END) IS NULL AS is_current,
       CASE WHEN phase = 1 THEN b_td ELSE s_td END AS transaction_date,
       CASE WHEN phase = 1 THEN f_buyer_id ELSE buyer_id END AS buyer_id,
       CASE WHEN phase = 1 THEN f_producer_id ELSE producer_id END AS producer_id,
       CASE WHEN phase = 1 THEN f_prod_item_id ELSE s_pid END AS prod_item_id,
       CASE WHEN phase = 1 THEN f_product_id ELSE product_id END AS product_id,
       CASE WHEN phase = 1 THEN f_subsidiary ELSE subsidiary END AS subsidiary,
       CASE WHEN phase = 1 THEN f_purchase_status ELSE purchase_status END AS purchase_status,
       CASE WHEN phase = 1 THEN f_release_date ELSE release_date END AS release_date,
       CASE WHEN phase = 1 THEN f_order_date ELSE order_date END AS order_date,
       CASE WHEN phase = 1 THEN f_item_quantity ELSE item_quantity END AS item_quantity,
       CASE WHEN phase = 1 THEN f_unit_price ELSE unit_price END AS unit_price,
       CASE WHEN phase = 1 THEN coalesce(f_item_quantity, 0) * coalesce(f_unit_price, 0)
            ELSE s_gmv END AS item_gmv,
       CASE WHEN phase = 1 THEN {_HASH} ELSE s_hash END AS hash_diff
FROM v
"""

# Landing day with the most purchase-log rows (ties: earliest); the default
# day for the single-day history queries.
BUSIEST_DAY_SQL = f"""
SELECT day FROM (SELECT {_DAY} AS day FROM purchase_events) WHERE day IS NOT NULL
GROUP BY day ORDER BY count(*) DESC, day LIMIT 1
""".replace("{{", "{").replace("}}", "}")

# Latest landing day in any of the three logs.
LAST_LANDING_DAY_SQL = f"""
SELECT max(day) FROM (
  SELECT {_DAY} AS day FROM purchase_events UNION ALL
  SELECT {_DAY} AS day FROM product_item_events UNION ALL
  SELECT {_DAY} AS day FROM extra_info_events)
""".replace("{{", "{").replace("}}", "}")


def backfill_sql(bound: str = "TRUE") -> str:
    """Backfill SQL restricted to landing days satisfying ``bound``."""
    return BACKFILL_HISTORY_SQL.replace("{bound}", bound).replace("{{", "{").replace("}}", "}")


def over_backfill(select: str, bound: str = "TRUE") -> str:
    """``select`` run over ``backfill_history`` computed with ``bound``."""
    return f"WITH backfill_history AS ({backfill_sql(bound)})\n{select}"


def upto_busiest_day() -> str:
    return f"day <= ({BUSIEST_DAY_SQL})"


def before_busiest_day() -> str:
    return f"day < ({BUSIEST_DAY_SQL})"


# ------------------------------------------------------------ shared pieces

def _hash_of(prefix: str = "") -> str:
    """SHA-256 of the ten tracked values of a row (columns named prefix+name)."""
    def render(c: str) -> str:
        col = f"{prefix}{c}"
        if c in ("order_date", "release_date"):
            return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
        if c == "unit_price":
            return f"CAST(CAST({col} AS DECIMAL(18,2)) AS VARCHAR)"
        return f"CAST({col} AS VARCHAR)"
    return "sha256(concat_ws('||', " + ", ".join(f"coalesce({render(c)}, '')" for c in _TRACKED) + "))"


_STATE_COLS = ("purchase_id, transaction_date, buyer_id, producer_id, prod_item_id, product_id, "
               "subsidiary, purchase_status, release_date, order_date, item_quantity, unit_price, item_gmv")

_HISTORY_COLS = ("purchase_id, valid_from, valid_to, is_current, transaction_date, buyer_id, producer_id, "
                 "prod_item_id, product_id, subsidiary, purchase_status, release_date, order_date, "
                 "item_quantity, unit_price, item_gmv, hash_diff")

_BUSIEST = f"({BUSIEST_DAY_SQL})"
_LAST_DAY = f"({LAST_LANDING_DAY_SQL})"
_FIRST_DAY = _LAST_DAY.replace("max(day)", "min(day)")

# Latest version per purchase of backfill_history.
_LATEST = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY valid_from DESC) AS rn
    FROM backfill_history) WHERE rn = 1)"""

# Month ends from the first to the last landing day.
_SPAN_MONTH_ENDS = f"""month_ends AS (
  SELECT CAST(last_day(m) AS DATE) AS x
  FROM generate_series(CAST(date_trunc('month', {_FIRST_DAY}) AS DATE),
                       CAST(date_trunc('month', {_LAST_DAY}) AS DATE), INTERVAL 1 MONTH) AS t(m))"""

# Monthly closes as of each day x of a CTE named as_of_days(x).
_CLOSES = """ranked AS (
  SELECT d.x AS as_of_date, b.*, row_number() OVER (PARTITION BY d.x, b.purchase_id
                                                   ORDER BY b.valid_from DESC) AS rn
  FROM as_of_days d JOIN backfill_history b ON b.valid_from <= d.x),
closes AS (
  SELECT as_of_date, CAST(date_trunc('month', transaction_date) AS DATE) AS reference_month,
         subsidiary, sum(item_gmv) AS monthly_gmv
  FROM ranked WHERE rn = 1 GROUP BY ALL)"""


def _full(select: str) -> str:
    return over_backfill(select)


# -------------------------------------------------------- history reports

BACKFILL_SELECT_SQL = over_backfill(f"SELECT {_HISTORY_COLS} FROM backfill_history")

CURRENT_PURCHASE_STATE_SQL = _full(f"SELECT {_STATE_COLS} FROM backfill_history WHERE is_current")

PURCHASE_ROW_HASH_SQL = _full(f"SELECT purchase_id, {_hash_of()} AS hash_diff FROM backfill_history WHERE is_current")

DAILY_APPROVED_GMV_SQL = _full("""
SELECT transaction_date, subsidiary, sum(item_gmv) AS daily_gmv FROM backfill_history
WHERE is_current AND purchase_status = 'APROVADA' GROUP BY 1, 2 ORDER BY 1 DESC""")

GMV_RUNNING_TOTAL_SQL = _full("""
, daily AS (SELECT transaction_date, subsidiary, sum(item_gmv) AS daily_gmv FROM backfill_history
            WHERE is_current AND purchase_status = 'APROVADA' GROUP BY 1, 2)
SELECT subsidiary, transaction_date, daily_gmv,
       sum(daily_gmv) OVER (PARTITION BY subsidiary ORDER BY transaction_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_gmv
FROM daily""")

MONTHLY_GMV_CURRENT_SQL = _full("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS reference_month, subsidiary,
       sum(item_gmv) AS monthly_gmv, count(*) AS purchases
FROM backfill_history WHERE is_current GROUP BY 1, 2""")

PRODUCER_MONTHLY_GMV_SQL = _full("""
SELECT producer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS reference_month,
       sum(item_gmv) AS gmv, count(*) AS purchases
FROM backfill_history WHERE is_current AND purchase_status = 'APROVADA' GROUP BY 1, 2""")

TOP_PRODUCERS_BY_MONTH_SQL = _full("""
SELECT reference_month, producer_id, gmv, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY reference_month
                                   ORDER BY gmv DESC NULLS LAST, producer_id) AS INTEGER) AS rank
  FROM (SELECT producer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS reference_month,
               sum(item_gmv) AS gmv
        FROM backfill_history WHERE is_current AND purchase_status = 'APROVADA'
          AND producer_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10""")

STATUS_TRANSITIONS_SQL = _full("""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT purchase_id) AS purchases FROM (
  SELECT purchase_id, lag(purchase_status) OVER w AS from_status, purchase_status AS to_status,
         lag(valid_from) OVER w AS prev_from
  FROM backfill_history WINDOW w AS (PARTITION BY purchase_id ORDER BY valid_from))
WHERE prev_from IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2""")

SUBSIDIARY_SWITCHES_SQL = _full("""
SELECT purchase_id, sum(CASE WHEN prev IS NOT NULL AND subsidiary IS NOT NULL AND prev <> subsidiary
                            THEN 1 ELSE 0 END) AS switches,
       arg_min(subsidiary, valid_from) FILTER (WHERE subsidiary IS NOT NULL) AS first_subsidiary,
       arg_max(subsidiary, valid_from) FILTER (WHERE subsidiary IS NOT NULL) AS last_subsidiary
FROM (SELECT *, lag(subsidiary) OVER (PARTITION BY purchase_id ORDER BY valid_from) AS prev
      FROM backfill_history)
GROUP BY 1 HAVING switches >= 1""")

REFUND_RATE_BY_PRODUCER_SQL = _full("""
SELECT c.producer_id, count(*) AS approved,
       sum(CASE WHEN c.purchase_status = 'REEMBOLSADA' THEN 1 ELSE 0 END) AS refunded,
       sum(CASE WHEN c.purchase_status = 'REEMBOLSADA' THEN 1 ELSE 0 END) / count(*) AS rate
FROM (SELECT purchase_id FROM backfill_history GROUP BY 1
      HAVING bool_or(purchase_status = 'APROVADA')) a
JOIN (SELECT * FROM backfill_history WHERE is_current) c USING (purchase_id)
GROUP BY 1""")

RELEASE_LAG_BY_PRODUCER_SQL = _full("""
SELECT producer_id, count(*) AS purchases,
       avg((epoch_us(release_date) - epoch_us(order_date)) / 3600000000.0) AS avg_hours,
       max((epoch_us(release_date) - epoch_us(order_date)) / 3600000000.0) AS max_hours
FROM backfill_history WHERE is_current AND order_date IS NOT NULL AND release_date IS NOT NULL
GROUP BY 1""")

BUYER_REPEAT_PURCHASES_SQL = _full("""
SELECT buyer_id, count(DISTINCT purchase_id) AS purchases,
       coalesce(sum(item_gmv) FILTER (WHERE purchase_status = 'APROVADA'), 0) AS approved_gmv,
       min(order_date) AS first_order
FROM backfill_history WHERE is_current AND buyer_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT purchase_id) >= 2""")

DAILY_PURCHASE_FUNNEL_SQL = _full("""
SELECT CAST(order_date AS DATE) AS day, count(*) AS opened,
       count(*) FILTER (WHERE purchase_status = 'APROVADA') AS approved,
       count(*) FILTER (WHERE purchase_status = 'CANCELADA') AS cancelled,
       count(*) FILTER (WHERE purchase_status = 'REEMBOLSADA') AS refunded,
       count(*) FILTER (WHERE purchase_status = 'INICIADA') AS started,
       count(*) FILTER (WHERE purchase_status IS NULL
                        OR purchase_status NOT IN ('APROVADA', 'CANCELADA', 'REEMBOLSADA', 'INICIADA')) AS other
FROM backfill_history WHERE is_current AND order_date IS NOT NULL GROUP BY 1""")

HISTORY_ANALYSIS_VIEW_SQL = _full("""
SELECT CAST(row_number() OVER (PARTITION BY purchase_id, transaction_date ORDER BY valid_from DESC) AS INTEGER) AS line,
       CAST(date_trunc('month', transaction_date) AS DATE) AS reference_month,
       purchase_id, transaction_date, subsidiary, purchase_status, buyer_id, item_quantity,
       unit_price, item_gmv, valid_from, valid_to, is_current
FROM backfill_history""")

HISTORY_AS_OF_DAYS_SQL = over_backfill(f"""
, {_SPAN_MONTH_ENDS}
SELECT x AS as_of, purchase_id, valid_from, transaction_date, buyer_id, producer_id, prod_item_id,
       product_id, subsidiary, purchase_status, release_date, order_date, item_quantity, unit_price, item_gmv
FROM month_ends JOIN backfill_history ON valid_from <= x AND (valid_to IS NULL OR x < valid_to)""")

INCREMENTAL_STATE_DAY_SQL = over_backfill(f", {_LATEST} SELECT {_STATE_COLS} FROM latest",
                                          upto_busiest_day())

SNAPSHOT_DAY_WRITE_SQL = over_backfill(f"""
, {_LATEST}
SELECT {_BUSIEST} AS processing_date, transaction_date, {_STATE_COLS.replace("transaction_date, ", "")} FROM latest
WHERE transaction_date = {_BUSIEST}""", upto_busiest_day())

MONTHLY_CLOSE_SQL = over_backfill(f"""
, {_LATEST}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS reference_month, subsidiary,
       sum(item_gmv) AS monthly_gmv, {_BUSIEST} AS as_of_date
FROM latest GROUP BY 1, 2""", upto_busiest_day())

MONTHLY_CLOSE_SERIES_SQL = over_backfill(f"""
, {_SPAN_MONTH_ENDS}, as_of_days AS (SELECT x FROM month_ends), {_CLOSES}
SELECT as_of_date, reference_month, subsidiary, monthly_gmv FROM closes""")

GMV_RESTATEMENTS_SQL = over_backfill(f"""
, as_of_days AS (SELECT {_BUSIEST} AS x UNION ALL SELECT {_LAST_DAY}), {_CLOSES},
a AS (SELECT * FROM closes WHERE as_of_date = {_BUSIEST}),
b AS (SELECT * FROM closes WHERE as_of_date = {_LAST_DAY})
SELECT coalesce(a.reference_month, b.reference_month) AS reference_month,
       CASE WHEN a.reference_month IS NOT NULL THEN a.subsidiary ELSE b.subsidiary END AS subsidiary,
       coalesce(a.monthly_gmv, 0) AS gmv_a, coalesce(b.monthly_gmv, 0) AS gmv_b,
       coalesce(b.monthly_gmv, 0) - coalesce(a.monthly_gmv, 0) AS change
FROM a FULL JOIN b ON a.reference_month = b.reference_month AND a.subsidiary IS NOT DISTINCT FROM b.subsidiary
WHERE abs(coalesce(b.monthly_gmv, 0) - coalesce(a.monthly_gmv, 0))
      > 1e-9 * greatest(abs(coalesce(a.monthly_gmv, 0)), abs(coalesce(b.monthly_gmv, 0)), 1.0)""")

_STATE_ON = """SELECT purchase_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m, subsidiary AS s,
         coalesce(CAST(item_gmv AS DECIMAL(28,2)), 0) AS v FROM backfill_history WHERE valid_from <= {day}
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY valid_from DESC) = 1"""

GMV_CHANGE_CAUSES_SQL = over_backfill(f"""
, a AS ({_STATE_ON.format(day=_BUSIEST)}), b AS ({_STATE_ON.format(day=_LAST_DAY)}),
pairs AS (SELECT purchase_id, a.m AS am, a.s AS sa, a.v AS av, b.m AS bm, b.s AS sb, b.v AS bv,
                 CASE WHEN a.purchase_id IS NULL THEN 'new' WHEN a.m IS DISTINCT FROM b.m THEN 'month'
                      WHEN a.s IS DISTINCT FROM b.s THEN 'subsidiary' WHEN a.v <> b.v THEN 'amount' END AS cause
          FROM b LEFT JOIN a USING (purchase_id)),
moves AS (SELECT purchase_id, cause, am AS m, sa AS s, -av AS v FROM pairs WHERE cause <> 'new'
          UNION ALL SELECT purchase_id, cause, bm, sb, bv FROM pairs WHERE cause IS NOT NULL)
SELECT m AS reference_month, s AS subsidiary, cause, CAST(sum(v) AS DECIMAL(28,2)) AS change, count(DISTINCT purchase_id) AS purchases
FROM moves GROUP BY ALL""")

_EVENT_MONTH_ENDS = f"""as_of_days AS (
  SELECT DISTINCT CAST(last_day(day) AS DATE) AS x FROM (
    SELECT {_DAY} AS day FROM purchase_events UNION ALL
    SELECT {_DAY} AS day FROM product_item_events UNION ALL
    SELECT {_DAY} AS day FROM extra_info_events) WHERE day IS NOT NULL)""".replace("{{", "{").replace("}}", "}")

SUBSIDIARY_TOTALS_SQL = over_backfill(f"""
, {_EVENT_MONTH_ENDS}, {_CLOSES}
SELECT subsidiary, sum(monthly_gmv) AS total_gmv FROM closes
WHERE as_of_date = (SELECT max(as_of_date) FROM closes) GROUP BY 1""")

FACT_PURCHASE_LOAD_SQL = _full("""
SELECT transaction_date, CAST(purchase_id AS BIGINT) AS purchase_id, subsidiary, item_quantity,
       CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(item_quantity * CAST(unit_price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS item_gmv
FROM backfill_history WHERE is_current AND regexp_full_match(purchase_id, '[0-9]+')""")

DAILY_GMV_FACT_SQL = _full("""
SELECT transaction_date, subsidiary, CAST(sum(item_gmv) AS DECIMAL(28,2)) AS daily_gmv FROM (
  SELECT transaction_date, subsidiary,
         CAST(item_quantity * CAST(unit_price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS item_gmv
  FROM backfill_history WHERE is_current AND regexp_full_match(purchase_id, '[0-9]+'))
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""")

CHANGED_PURCHASES_SQL = f"""
WITH prior AS ({backfill_sql(before_busiest_day())}),
upto AS ({backfill_sql(upto_busiest_day())})
SELECT p.purchase_id, p.valid_from AS old_valid_from, p.purchase_status AS old_status,
       u.purchase_status AS new_status, p.subsidiary AS old_subsidiary, u.subsidiary AS new_subsidiary
FROM prior p JOIN upto u ON p.purchase_id = u.purchase_id
WHERE p.is_current AND u.valid_from = {_BUSIEST}"""


def _usable_on(table: str) -> str:
    return (f"SELECT DISTINCT purchase_id FROM {table} WHERE purchase_id IS NOT NULL "
            f"AND transaction_datetime IS NOT NULL AND {_DAY} = {_BUSIEST}").replace("{{", "{").replace("}}", "}")


NEW_PURCHASES_SQL = over_backfill(f"""
, firsts AS (SELECT purchase_id FROM backfill_history GROUP BY 1 HAVING min(valid_from) = {_BUSIEST})
SELECT f.purchase_id, concat_ws(',', CASE WHEN p.purchase_id IS NOT NULL THEN 'purchase' END,
                                     CASE WHEN i.purchase_id IS NOT NULL THEN 'item' END,
                                     CASE WHEN e.purchase_id IS NOT NULL THEN 'extra' END) AS sources
FROM firsts f LEFT JOIN ({_usable_on('purchase_events')}) p USING (purchase_id)
LEFT JOIN ({_usable_on('product_item_events')}) i USING (purchase_id)
LEFT JOIN ({_usable_on('extra_info_events')}) e USING (purchase_id)""", upto_busiest_day())


# ------------------------------------------------------------- rankings

_LINES = """SELECT p.purchase_id, p.producer_id, i.product_id, p.order_date, i.item_quantity, i.purchase_value,
       i.item_quantity * i.purchase_value AS revenue
FROM purchase p JOIN product_item i
  ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
WHERE p.release_date IS NOT NULL"""

PURCHASE_REVENUE_LINES_SQL = _LINES

PRODUCER_REVENUE_SQL = f"""
SELECT producer_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT purchase_id) AS purchases
FROM ({_LINES}) GROUP BY 1"""

PRODUCER_PRODUCT_REVENUE_SQL = f"""
SELECT producer_id, product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(item_quantity) AS BIGINT) AS quantity
FROM ({_LINES}) GROUP BY 1, 2"""

TOP_PRODUCERS_2021_SQL = f"""
SELECT producer_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM ({_LINES}) WHERE order_date >= TIMESTAMP '2021-01-01' AND order_date < TIMESTAMP '2022-01-01'
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, producer_id NULLS LAST LIMIT 50"""

TOP2_PRODUCTS_PER_PRODUCER_SQL = f"""
SELECT producer_id, product_id, revenue, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY producer_id
                                   ORDER BY revenue DESC NULLS LAST, product_id NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT producer_id, product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
        FROM ({_LINES}) GROUP BY 1, 2))
WHERE rank <= 2"""

PRODUCER_REVENUE_BY_YEAR_SQL = f"""
SELECT year, producer_id, revenue,
       CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST,
                               producer_id NULLS LAST) AS INTEGER) AS rank
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, producer_id,
             CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM ({_LINES}) GROUP BY 1, 2)"""


# ------------------------------------------------ state from whole logs

def _latest(table: str, columns: list[str], bound: str = "TRUE") -> str:
    ties = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in columns)
    day = _DAY.replace("{{", "{").replace("}}", "}")
    return f"""SELECT * EXCLUDE (rn), {day} AS day FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC, {ties}) AS rn
  FROM {table} WHERE purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL AND ({bound}))
WHERE rn = 1"""


_DAY_BOUND = f"{_DAY} <= {_BUSIEST}".replace("{{", "{").replace("}}", "}")

LATEST_PURCHASE_STATE_SQL = f"""
SELECT purchase_id, buyer_id, producer_id, prod_item_id, order_date, release_date, purchase_status,
       day AS transaction_date FROM ({_latest('purchase_events', _P_COLS)})"""

LATEST_ITEM_STATE_SQL = f"""
SELECT purchase_id, prod_item_id, product_id, item_quantity, purchase_value AS unit_price,
       day AS transaction_date FROM ({_latest('product_item_events', _I_COLS)})"""

LATEST_EXTRA_STATE_SQL = f"""
SELECT purchase_id, subsidiary, day AS transaction_date FROM ({_latest('extra_info_events', _E_COLS)})"""


def _state_full(bound: str = "TRUE") -> str:
    return f"""
SELECT coalesce(p.purchase_id, i.purchase_id, e.purchase_id) AS purchase_id,
       coalesce(p.day, i.day, e.day) AS transaction_date, p.buyer_id, p.producer_id,
       coalesce(p.prod_item_id, i.prod_item_id) AS prod_item_id, i.product_id, e.subsidiary,
       p.purchase_status, p.release_date, p.order_date, i.item_quantity, i.purchase_value AS unit_price,
       coalesce(i.item_quantity, 0) * coalesce(i.purchase_value, 0) AS item_gmv
FROM ({_latest('purchase_events', _P_COLS, bound)}) p
FULL JOIN ({_latest('product_item_events', _I_COLS, bound)}) i ON p.purchase_id = i.purchase_id
FULL JOIN ({_latest('extra_info_events', _E_COLS, bound)}) e
  ON coalesce(p.purchase_id, i.purchase_id) = e.purchase_id"""


PURCHASE_STATE_FULL_SQL = _state_full()

SNAPSHOT_AS_OF_SQL = f"""
SELECT {_BUSIEST} AS transaction_date, p.purchase_id, p.buyer_id, p.producer_id, i.product_id,
       e.subsidiary, i.item_quantity, i.purchase_value AS unit_price,
       i.item_quantity * i.purchase_value AS item_gmv
FROM ({_latest('purchase_events', _P_COLS, _DAY_BOUND)}) p
LEFT JOIN ({_latest('product_item_events', _I_COLS, _DAY_BOUND)}) i USING (purchase_id)
LEFT JOIN ({_latest('extra_info_events', _E_COLS, _DAY_BOUND)}) e USING (purchase_id)"""

HISTORY_INITIAL_LOAD_SQL = f"""
SELECT purchase_id, transaction_date AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current,
       transaction_date, buyer_id, producer_id, prod_item_id, product_id, subsidiary, purchase_status,
       release_date, order_date, item_quantity, unit_price, item_gmv, {_hash_of()} AS hash_diff
FROM ({_state_full(_DAY_BOUND)})"""


# -------------------------------------------------- delivered history

VERSION_COUNTS_SQL = "SELECT is_current, count(*) AS rows FROM purchase_history GROUP BY 1"

HISTORY_PREVIEW_SQL = """
SELECT purchase_id, valid_from, valid_to, is_current, purchase_status, subsidiary, item_gmv, hash_diff
FROM purchase_history ORDER BY CAST(purchase_id AS VARCHAR), valid_from LIMIT 20"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH h AS (
  SELECT *, lead(valid_from) OVER w AS nxt, lag(hash_diff) OVER w AS prev_hash
  FROM purchase_history WINDOW w AS (PARTITION BY purchase_id ORDER BY valid_from)),
k AS (
  SELECT purchase_id, count(*) FILTER (WHERE is_current) AS cur,
         bool_or(valid_to IS NOT NULL AND valid_to <= valid_from) AS bad_interval,
         bool_or(valid_to IS NOT NULL AND nxt IS NOT NULL AND valid_to <> nxt) AS gap,
         bool_or(valid_to IS NULL AND nxt IS NOT NULL) AS open_not_last,
         bool_or(prev_hash IS NOT NULL AND prev_hash = hash_diff) AS same_hash
  FROM h GROUP BY 1)
SELECT purchase_id, 'no_current' AS problem FROM k WHERE cur = 0
UNION ALL SELECT purchase_id, 'many_current' FROM k WHERE cur > 1
UNION ALL SELECT purchase_id, 'bad_interval' FROM k WHERE bad_interval
UNION ALL SELECT purchase_id, 'gap_or_overlap' FROM k WHERE gap
UNION ALL SELECT purchase_id, 'open_not_last' FROM k WHERE open_not_last
UNION ALL SELECT purchase_id, 'same_hash' FROM k WHERE same_hash"""


# ------------------------------------------------------- log checks

_LOG_TABLES = ["purchase_events", "product_item_events", "extra_info_events"]
_DAY_PLAIN = _DAY.replace("{{", "{").replace("}}", "}")

EVENT_QUARANTINE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, purchase_id, transaction_datetime, transaction_date,
       CASE WHEN purchase_id IS NULL OR trim(purchase_id) = '' THEN 'missing_id'
            WHEN transaction_datetime IS NULL THEN 'missing_time'
            WHEN {_DAY_PLAIN} IS NULL THEN 'bad_day' END AS reason
FROM {t} WHERE purchase_id IS NULL OR trim(purchase_id) = '' OR transaction_datetime IS NULL
            OR {_DAY_PLAIN} IS NULL""" for t in _LOG_TABLES)

DUPLICATE_EVENT_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, transaction_date, count(*) AS groups, sum(n - 1) AS extra_rows
FROM (SELECT transaction_date, count(*) AS n FROM {t} GROUP BY ALL_COLUMNS HAVING count(*) >= 2)
GROUP BY 2""".replace("GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join(
    {"purchase_events": _P_COLS, "product_item_events": _I_COLS, "extra_info_events": _E_COLS}[t]))
    .replace("SELECT transaction_date, count(*) AS n", "SELECT " + ", ".join(
        {"purchase_events": _P_COLS, "product_item_events": _I_COLS, "extra_info_events": _E_COLS}[t])
        + ", count(*) AS n") for t in _LOG_TABLES)

LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, CAST(date_diff('day', CAST(transaction_datetime AS DATE), {_DAY_PLAIN}) AS INTEGER) AS lag_days,
       count(*) AS events
FROM {t} WHERE transaction_datetime IS NOT NULL AND {_DAY_PLAIN} IS NOT NULL GROUP BY 1, 2""" for t in _LOG_TABLES)

ORPHAN_ITEM_EVENTS_SQL = f"""
WITH firstp AS (SELECT purchase_id, min({_DAY_PLAIN}) AS fp FROM purchase_events
                WHERE purchase_id IS NOT NULL AND {_DAY_PLAIN} IS NOT NULL GROUP BY 1),
ev AS (SELECT 'product_item_events' AS source, purchase_id, {_DAY_PLAIN} AS day FROM product_item_events
       UNION ALL SELECT 'extra_info_events', purchase_id, {_DAY_PLAIN} FROM extra_info_events)
SELECT source, day, count(*) AS events, count(DISTINCT ev.purchase_id) AS purchases
FROM ev LEFT JOIN firstp USING (purchase_id)
WHERE ev.purchase_id IS NOT NULL AND day IS NOT NULL AND (fp IS NULL OR fp > day)
  AND ev.purchase_id NOT IN (SELECT purchase_id FROM purchase_history WHERE purchase_id IS NOT NULL)
GROUP BY 1, 2"""

PRICE_CORRECTIONS_SQL = """
SELECT purchase_id, first(purchase_value ORDER BY transaction_datetime, purchase_value) AS first_price,
       last(purchase_value ORDER BY transaction_datetime, purchase_value) AS last_price,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> purchase_value) AS changes
FROM (SELECT *, lag(purchase_value) OVER (PARTITION BY purchase_id ORDER BY transaction_datetime, purchase_value) AS prev
      FROM product_item_events
      WHERE purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL AND purchase_value IS NOT NULL)
GROUP BY 1 HAVING changes >= 1"""

APPROX_TOP_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS events FROM product_item_events WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, events FROM c WHERE events >= 0.01 * (SELECT sum(events) FROM c)"""


# ------------------------------------------------------------ older job

HISTORY_CLOSE_OR_INSERT_V1_SQL = f"""
WITH snap AS ({SNAPSHOT_AS_OF_SQL}),
cur AS (SELECT * FROM purchase_history WHERE is_current),
closing AS (
  SELECT c.purchase_id, c.valid_from FROM cur c JOIN snap s USING (purchase_id)
  WHERE c.product_id IS DISTINCT FROM s.product_id OR c.subsidiary IS DISTINCT FROM s.subsidiary
     OR c.item_quantity IS DISTINCT FROM s.item_quantity OR c.unit_price IS DISTINCT FROM s.unit_price)
SELECT h.purchase_id, h.valid_from,
       CASE WHEN k.purchase_id IS NOT NULL THEN {_BUSIEST} ELSE h.valid_to END AS valid_to,
       CASE WHEN k.purchase_id IS NOT NULL THEN false ELSE h.is_current END AS is_current,
       h.product_id, h.subsidiary, h.item_quantity, h.unit_price, h.item_gmv
FROM purchase_history h LEFT JOIN closing k ON h.purchase_id = k.purchase_id AND h.valid_from = k.valid_from
UNION ALL
SELECT s.purchase_id, {_BUSIEST}, CAST(NULL AS DATE), true, s.product_id, s.subsidiary, s.item_quantity,
       s.unit_price, s.item_gmv
FROM snap s WHERE s.purchase_id NOT IN (SELECT purchase_id FROM cur WHERE purchase_id IS NOT NULL)"""


def _as_of_winners(table: str, columns: list[str], keep: str) -> str:
    ties = ", ".join(f"CAST(ev.{c} AS VARCHAR) DESC NULLS LAST" for c in columns)
    return f"""
  SELECT m.x, ev.purchase_id, {keep} FROM month_ends m
  JOIN (SELECT *, {_DAY_PLAIN} AS d FROM {table}
        WHERE purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL) ev ON ev.d <= m.x
  QUALIFY row_number() OVER (PARTITION BY m.x, ev.purchase_id
                             ORDER BY ev.transaction_datetime DESC, {ties}) = 1"""


MONTHLY_SNAPSHOT_TOTALS_V1_SQL = f"""
WITH {_SPAN_MONTH_ENDS},
p AS ({_as_of_winners('purchase_events', _P_COLS, 'ev.purchase_id AS pid')}),
i AS ({_as_of_winners('product_item_events', _I_COLS, 'ev.item_quantity, ev.purchase_value')}),
e AS ({_as_of_winners('extra_info_events', _E_COLS, 'ev.subsidiary')})
SELECT CAST(date_trunc('month', p.x) AS DATE) AS reference_month, e.subsidiary,
       sum(i.item_quantity * i.purchase_value) AS total, (SELECT max(x) FROM month_ends) AS as_of_date
FROM p LEFT JOIN i USING (x, purchase_id) LEFT JOIN e USING (x, purchase_id)
GROUP BY 1, 2"""

SUBSIDIARY_VARIANTS_SQL = """
SELECT subsidiary, lower(trim(subsidiary)) AS normalized,
       lower(trim(subsidiary)) IN ('nacional', 'internacional') AS fixable,
       CAST(length(subsidiary) AS INTEGER) AS length, length(subsidiary) > 40 AS too_long,
       count(*) AS events, count(DISTINCT purchase_id) AS purchases
FROM extra_info_events
WHERE subsidiary IS NOT NULL AND subsidiary NOT IN ('nacional', 'internacional')
GROUP BY subsidiary"""

# ------------------------------------------------------------- stored tables

CURRENT_STATE_TABLE_SQL = over_backfill(f"""
SELECT {_HISTORY_COLS} FROM backfill_history
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY valid_from DESC, valid_to DESC NULLS FIRST) = 1""")

ROLLBACK_TO_DAY_SQL = over_backfill(f"SELECT {_HISTORY_COLS} FROM backfill_history", upto_busiest_day())

LAND_CHANGE_LOGS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, {_DAY_PLAIN} AS day, count(*) AS row_count, count(DISTINCT purchase_id) AS purchases
FROM {t} GROUP BY 2""" for t in ("purchase_events", "product_item_events", "extra_info_events"))

HISTORY_REPAIR_SQL = f"""
WITH hashed AS (SELECT * REPLACE ({_hash_of()} AS hash_diff) FROM purchase_history),
kept AS (SELECT * FROM hashed QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY purchase_id ORDER BY valid_from)),
closed AS (SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY purchase_id ORDER BY valid_from) AS valid_to) FROM kept)
SELECT {_HISTORY_COLS} FROM (SELECT * REPLACE (valid_to IS NULL AS is_current) FROM closed)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = over_backfill("""
, bought AS (SELECT DISTINCT buyer_id, product_id FROM backfill_history
             WHERE is_current AND purchase_status = 'APROVADA' AND buyer_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
SELECT p.product_id AS product_a, q.product_id AS product_b, count(*) AS buyers, min(a.n) AS buyers_a, min(b.n) AS buyers_b
FROM bought p JOIN bought q ON p.buyer_id = q.buyer_id AND p.product_id < q.product_id
JOIN buyers a ON a.product_id = p.product_id JOIN buyers b ON b.product_id = q.product_id GROUP BY 1, 2""")
