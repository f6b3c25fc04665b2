"""Stock and demand reviews: how old the stock is, which changes nobody can
explain, which customers are late with a repeat order, and which forecasting
method suits a part."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.operators.demand import demand_matrix, sale_columns, stock_movements
from stockcast.operators.service import INVOICE_NUMBER_SQL, join_by_number, with_invoice_number
from stockcast.plans.forecast import STOCK_MOVEMENTS_SQL, forecast_ctes_sql
from stockcast.plans.loads import (LEDGER_INCREMENTAL_LOAD_SQL, NEWEST_SNAPSHOT_CTES_SQL, ledger_incremental_load,
                                   newest_snapshot_lines)
from stockcast.sources.exports import parse_snapshot_lines
from stockcast.sources.tables import LEDGERS, Inventory


def stock_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Per part and year of receipt: units of the stock on hand and what they
    cost.  Stock consists of the units received last; units that no receipt
    covers have no year.

    Receipts are added up by day first, so a part with very many receipts is one
    row a day; single receipts are looked at only for the day on which the stock
    is reached.
    """
    inv = Inventory(spark, root)
    stock = inv.on_hand.where("on_hand_qty > 0").select("part_id", "on_hand_qty")
    receipts = inv.receipts.where("original_qty > 0").select("part_id", "txn_date", "entry_no", "original_qty", "inventory_cost")
    newer = Window.partitionBy("part_id").orderBy(F.desc("txn_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = (receipts.groupBy("part_id", "txn_date").agg(F.sum("original_qty").alias("qty"), F.sum("inventory_cost").alias("stock_value"))
            .join(stock, "part_id").withColumn("left", F.col("on_hand_qty") - F.coalesce(F.sum("qty").over(newer), F.lit(0))))
    year = F.year("txn_date").alias("received_year")
    whole = days.where("qty <= left").select("part_id", year, "qty", "stock_value")
    reached = days.where("left > 0 AND qty > left").select("part_id", "txn_date", "left")
    later = Window.partitionBy("part_id").orderBy(F.desc("entry_no")).rowsBetween(Window.unboundedPreceding, -1)
    units = F.least(F.col("original_qty"), F.col("left") - F.coalesce(F.sum("original_qty").over(later), F.lit(0)))
    part = (receipts.join(reached, ["part_id", "txn_date"]).withColumn("qty", units).where("qty > 0")
            .select("part_id", year, "qty", (F.col("qty") * F.col("inventory_cost") / F.col("original_qty")).alias("stock_value")))
    received = receipts.groupBy("part_id").agg(F.sum("original_qty").alias("received"))
    uncovered = (stock.join(received, "part_id", "left").withColumn("qty", F.col("on_hand_qty") - F.coalesce("received", F.lit(0))).where("qty > 0")
                 .select("part_id", F.lit(None).cast("int").alias("received_year"), "qty", F.lit(None).cast("double").alias("stock_value")))
    return (whole.unionByName(part).unionByName(uncovered).groupBy("part_id", "received_year")
            .agg(F.sum("qty").alias("qty"), F.sum("stock_value").alias("stock_value")))


def unexplained_stock_change(spark: SparkSession, root: str) -> DataFrame:
    """Per part: stock before and after the newest snapshot export, what the
    newest ledger exports add in between, and the difference they leave open."""
    inv = Inventory(spark, root)
    figures = ["old_qty", "received", "issued", "adjusted", "new_qty"]

    def only(rows: DataFrame, **known: Column) -> DataFrame:
        return rows.select("part_id", *[known.get(f, F.lit(None)).cast("bigint").alias(f) for f in figures])

    moved = {f: F.when(F.col("ledger") == ledger, F.col("original_qty"))
             for f, ledger in (("received", "receipts"), ("issued", "issues"), ("adjusted", "adjustments"))}
    found = (only(inv.on_hand, old_qty=F.col("on_hand_qty"))
             .unionByName(only(ledger_incremental_load(spark, root), **moved))
             .unionByName(only(parse_snapshot_lines(newest_snapshot_lines(inv.on_hand_export)).where("valid"), new_qty=F.col("on_hand_qty"))))
    sums = found.groupBy("part_id").agg(*[F.sum(f).alias(f) for f in figures]).fillna(0, ["received", "issued", "adjusted"])
    open_ = F.coalesce("new_qty", F.lit(0)) - (F.coalesce("old_qty", F.lit(0)) + F.col("received") - F.col("issued") + F.col("adjusted"))
    return sums.withColumn("unexplained", open_)


def repeat_orders_due(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and part bought on several days: the usual interval and
    quantity, when the next order is due and how late it is at the newest issue."""
    inv = Inventory(spark, root)
    holders = inv.invoices.where("invoice_no > 0 AND customer_id IS NOT NULL").select("invoice_no", "customer_id").distinct()
    cited = with_invoice_number(inv.issues.where("original_qty > 0")).where("invoice_no > 0").select("part_id", "txn_date", "original_qty", "invoice_no")
    days = (join_by_number(cited, holders).where("customer_id IS NOT NULL")
            .groupBy("customer_id", "part_id", "txn_date").agg(F.sum("original_qty").alias("qty")))
    pairs = days.groupBy("customer_id", "part_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date"), F.sum("qty").alias("qty"))
    span, steps = F.datediff("last_date", "first_date"), F.col("order_days") - 1
    # Halves go up: floor(span / steps + 1/2) in whole numbers.
    next_due = F.date_add("last_date", F.floor((2 * span + steps) / (2 * steps)).cast("int"))
    today = inv.issues.agg(F.max("txn_date")).first()[0]
    return pairs.where("order_days > 1").select(
        "customer_id", "part_id", "order_days", "last_date", (span / steps).alias("interval_days"), (F.col("qty") / F.col("order_days")).alias("avg_qty"),
        next_due.alias("next_due"), F.datediff(F.lit(today), next_due).cast("bigint").alias("days_late"))


#: In order of preference when errors are equal.
METHODS = ("trend", "mean", "median", "last")


def next_by_method(totals: list[Column], method: str) -> tuple[Column, int]:
    """The next year's forecast from yearly totals as a whole number and its divisor."""
    n = len(totals)
    if method == "last":
        return totals[-1], 1
    if method == "mean":
        return sum(totals[1:], totals[0]), n
    if method == "median":
        ordered = F.array_sort(F.array(*totals))
        return F.element_at(ordered, (n + 1) // 2) + F.element_at(ordered, n // 2 + 1), 2
    # The least-squares line through (1, y1) .. (n, yn), read at n + 1, is a weighted sum of the totals.
    middle, spread = Fraction(n + 1, 2), Fraction(n * (n * n - 1), 12)
    weights = [Fraction(1, n) + (x - middle) * (n + 1 - middle) / spread for x in range(1, n + 1)]
    divisor = math.lcm(*(w.denominator for w in weights))
    whole = [F.lit(int(w * divisor)) * y for w, y in zip(weights, totals, strict=True)]
    return sum(whole[1:], whole[0]), divisor


def forecast_method_choice(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per active part: how far each method's forecasts of the last two years
    missed on average, the method that came closest, and its forecast for the
    next year.  Errors are compared as whole numbers, so ties are exact."""
    inv = Inventory(spark, root)
    parts = demand_matrix(inv.parts, stock_movements(inv.issues, inv.adjustments), cfg).where("active")
    y = [F.col(c).cast("decimal(38,0)") for c in sale_columns(cfg)]
    tests = {m: [(*next_by_method(y[:k], m), y[k]) for k in (len(y) - 2, len(y) - 1)] for m in METHODS}
    scale = math.lcm(*(divisor for runs in tests.values() for _, divisor, _ in runs))
    misses = {m: sum(F.abs(value * (scale // divisor) - actual * scale) for value, divisor, actual in runs) for m, runs in tests.items()}
    least = F.least(*[F.col(f"{m}_miss") for m in METHODS])
    method, forecast = F.lit(None), F.lit(None)
    for m in reversed(METHODS):
        value, divisor = next_by_method(y, m)
        closest = F.col(f"{m}_miss") == least
        method, forecast = F.when(closest, F.lit(m)).otherwise(method), F.when(closest, value.cast("double") / divisor).otherwise(forecast)
    return (parts.withColumns({f"{m}_miss": miss.cast("decimal(38,0)") for m, miss in misses.items()})
            .select("part_id", *[(F.col(f"{m}_miss").cast("double") / (2 * scale)).alias(f"{m}_error") for m in METHODS],
                    method.alias("method"), forecast.alias("forecast_2022" if cfg.last_year == 2021 else f"forecast_{cfg.last_year + 1}")))


# --- equivalent SQL -----------------------------------------------------------
STOCK_AGEING_SQL = """
WITH taken AS (
  SELECT r.part_id, year(r.txn_date) AS received_year, r.original_qty, r.inventory_cost,
         least(r.original_qty, o.on_hand_qty - coalesce(sum(r.original_qty) OVER (
           PARTITION BY r.part_id ORDER BY r.txn_date DESC, r.entry_no DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS qty
  FROM ic_receipts r JOIN ic_on_hand o USING (part_id) WHERE r.original_qty > 0 AND o.on_hand_qty > 0),
covered AS (SELECT part_id, sum(qty) AS qty FROM taken WHERE qty > 0 GROUP BY part_id)
SELECT part_id, CAST(received_year AS INTEGER) AS received_year, CAST(sum(qty) AS BIGINT) AS qty, sum(qty * inventory_cost / original_qty) AS stock_value
FROM taken WHERE qty > 0 GROUP BY ALL
UNION ALL
SELECT o.part_id, NULL, CAST(o.on_hand_qty - coalesce(c.qty, 0) AS BIGINT), NULL
FROM ic_on_hand o LEFT JOIN covered c USING (part_id) WHERE o.on_hand_qty > 0 AND o.on_hand_qty > coalesce(c.qty, 0)"""

UNEXPLAINED_STOCK_CHANGE_SQL = f"""
WITH {NEWEST_SNAPSHOT_CTES_SQL},
added AS (SELECT part_id, {", ".join(f"sum(original_qty) FILTER (ledger = '{name}') AS {name}" for name in LEDGERS)}
          FROM ({LEDGER_INCREMENTAL_LOAD_SQL}) l GROUP BY part_id),
fresh AS (SELECT part_id, sum(on_hand_qty) AS new_qty FROM snap_new WHERE valid GROUP BY part_id),
ids AS (SELECT part_id FROM ic_on_hand UNION SELECT part_id FROM added UNION SELECT part_id FROM fresh)
SELECT part_id, on_hand_qty AS old_qty, CAST(coalesce(receipts, 0) AS BIGINT) AS received, CAST(coalesce(issues, 0) AS BIGINT) AS issued,
       CAST(coalesce(adjustments, 0) AS BIGINT) AS adjusted, CAST(new_qty AS BIGINT) AS new_qty,
       CAST(coalesce(new_qty, 0) - coalesce(on_hand_qty, 0) - coalesce(receipts, 0) + coalesce(issues, 0) - coalesce(adjustments, 0) AS BIGINT) AS unexplained
FROM ids LEFT JOIN ic_on_hand USING (part_id) LEFT JOIN added USING (part_id) LEFT JOIN fresh USING (part_id)"""

REPEAT_ORDERS_DUE_SQL = f"""
WITH bought AS (
  SELECT customer_id, part_id, txn_date, original_qty
  FROM (SELECT *, {INVOICE_NUMBER_SQL} AS invoice_no FROM ic_issues WHERE original_qty > 0) i
  JOIN (SELECT DISTINCT invoice_no, customer_id FROM oe_invoices WHERE customer_id IS NOT NULL) v USING (invoice_no) WHERE invoice_no > 0),
pairs AS (
  SELECT customer_id, part_id, count(DISTINCT txn_date) AS order_days, max(txn_date) AS last_date,
         date_diff('day', min(txn_date), max(txn_date)) / (count(DISTINCT txn_date) - 1) AS interval_days,
         sum(original_qty) / count(DISTINCT txn_date) AS avg_qty
  FROM bought GROUP BY ALL HAVING count(DISTINCT txn_date) > 1),
due AS (SELECT *, CAST(last_date + CAST(floor(interval_days + 0.5) AS INTEGER) AS DATE) AS next_due FROM pairs)
SELECT *, date_diff('day', next_due, (SELECT max(txn_date) FROM ic_issues)) AS days_late FROM due"""

FORECAST_METHOD_CHOICE_SQL = f"""
WITH {forecast_ctes_sql(STOCK_MOVEMENTS_SQL)},
totals AS (SELECT part_id, sale_2017 AS a, sale_2018 AS b, sale_2019 AS c, sale_2020 AS d, sale_2021 AS e FROM active),
lists AS (SELECT *, list_sort([a, b, c]) AS m3, list_sort([a, b, c, d]) AS m4, list_sort([a, b, c, d, e]) AS m5 FROM totals),
misses AS (
  SELECT *, abs(4 * (-2 * a + b + 4 * c) - 12 * d) + abs(6 * (-a + c + 2 * d) - 12 * e) AS t,
         abs(4 * (a + b + c) - 12 * d) + abs(3 * (a + b + c + d) - 12 * e) AS m,
         abs(12 * m3[2] - 12 * d) + abs(6 * (m4[2] + m4[3]) - 12 * e) AS k, abs(12 * c - 12 * d) + abs(12 * d - 12 * e) AS l FROM lists)
SELECT part_id, t / 24 AS trend_error, m / 24 AS mean_error, k / 24 AS median_error, l / 24 AS last_error,
       CASE least(t, m, k, l) WHEN t THEN 'trend' WHEN m THEN 'mean' WHEN k THEN 'median' ELSE 'last' END AS method,
       CASE least(t, m, k, l) WHEN t THEN (-4 * a - b + 2 * c + 5 * d + 8 * e) / 10 WHEN m THEN (a + b + c + d + e) / 5
            WHEN k THEN CAST(m5[3] AS DOUBLE) ELSE CAST(e AS DOUBLE) END AS forecast_2022
FROM misses"""
