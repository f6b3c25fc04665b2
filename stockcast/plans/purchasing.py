"""Purchasing jobs: what to order, what is still to come, what stock costs and
how it moved.

Ledger rows are always totalled per part (and day, month or year) before they
are joined or put into a window, so a part with a large share of all movements
is combined on the map side and no window holds more than one row per part and
day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.columns import EXACT, eligible_part
from stockcast.operators.demand import demand_matrix, in_years, matrix_from_totals, sale_columns, stock_movements, zero_fill
from stockcast.operators.trend import with_trend
from stockcast.plans.forecast import DISTINCT_MOVEMENTS_SQL, forecast_ctes_sql, forecast_from_matrix
from stockcast.sources.tables import LEDGERS, Inventory


def cited_order(comment: str = "comment") -> F.Column:
    """The purchase-order number a receipt cites: the first run of digits."""
    return F.regexp_extract(comment, "[0-9]+", 0).try_cast("bigint")


def reorder_candidates(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active parts whose available stock is below the low demand bound over
    their lead time, and the whole packs that lift it there (and to 0 at least).

    Amounts are compared as whole hundredths of a unit times days, so a part
    whose stock equals its demand exactly is never listed.  Parts without stock
    figures or without a lead time are left out; an unknown pack size is 1.
    """
    inv = Inventory(spark, root)
    forecast = forecast_from_matrix(demand_matrix(inv.parts, stock_movements(inv.issues, inv.adjustments), cfg), inv.on_hand, cfg,
                                    extra=("vendor_id",))
    terms = inv.table("ic_reorder_terms").where("lead_days >= 0")
    scale = F.lit(100 * cfg.days_per_year).cast(EXACT)
    hundredths = (F.col("low_annual").cast("decimal(20,2)") * 100).cast(EXACT)
    sized = forecast.where("quantity IS NOT NULL").join(terms, "part_id").withColumns({
        "need": (hundredths * F.col("lead_days")).cast(EXACT), "have": (F.col("quantity") * scale).cast(EXACT),
        "pack": F.greatest(F.coalesce("order_multiple", F.lit(1)), F.lit(1)).cast("bigint")})
    short = sized.where("have < need").withColumns({
        "lacking": (F.greatest("need", F.lit(0).cast(EXACT)) - F.col("have")).cast(EXACT),
        "pack_size": (F.col("pack") * scale).cast(EXACT)})
    return short.select(
        "part_id", "vendor_id", "quantity", "low_annual", "lead_days",
        (F.col("need").cast("double") / scale.cast("double")).alias("lead_demand"),
        (F.expr("(lacking + pack_size - 1) div pack_size") * F.col("pack")).alias("order_qty"))


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand valued at the unit cost of each part's latest receipt, one
    row per part and one per vendor.  Parts never received count as unpriced."""
    inv = Inventory(spark, root)
    latest = F.max_by(F.col("inventory_cost") / F.col("original_qty"), F.struct("txn_date", "entry_no"))
    cost = inv.receipts.where("original_qty > 0").groupBy("part_id").agg(latest.alias("unit_cost"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    parts = (inv.on_hand.select("part_id", "on_hand_qty").join(cost, "part_id", "left")
             .join(inv.parts.select("part_id", "vendor_id"), "part_id", "left")
             .select(F.lit("part").alias("level"), "vendor_id", "part_id", one.alias("parts"),
                     F.when(F.col("unit_cost").isNull(), one).otherwise(none).alias("unpriced"), "on_hand_qty", "unit_cost",
                     (F.col("on_hand_qty") * F.col("unit_cost")).alias("stock_value")))
    vendors = parts.groupBy("vendor_id").agg(*[F.sum(c).alias(c) for c in ("parts", "unpriced", "on_hand_qty", "stock_value")])
    return parts.unionByName(vendors.withColumns({
        "level": F.lit("vendor"), "part_id": F.lit(None).cast("string"), "unit_cost": F.lit(None).cast("double")}))


def purchase_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Cost per unit of each part and year it was bought in, against the last
    year before in which it was bought."""
    bought = (Inventory(spark, root).receipts.where("original_qty > 0")
              .groupBy("part_id", F.year("txn_date").cast("int").alias("year"))
              .agg(F.sum("original_qty").alias("qty"), F.sum("actual_cost").alias("cost"))
              .select("part_id", "year", "qty", (F.col("cost") / F.col("qty")).alias("unit_cost")))
    before = Window.partitionBy("part_id").orderBy("year")
    return bought.withColumns({"prev_year": F.lag("year").over(before), "prev_unit_cost": F.lag("unit_cost").over(before)}) \
        .withColumn("price_ratio", F.try_divide("unit_cost", "prev_unit_cost"))


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-order lines not yet received in full, and what is to come."""
    inv = Inventory(spark, root)
    received = (inv.receipts.select("part_id", "txn_date", "original_qty", cited_order().alias("po_no"))
                .where("po_no IS NOT NULL").groupBy("po_no", "part_id")
                .agg(F.sum("original_qty").alias("received_qty"), F.max("txn_date").alias("last_receipt")))
    lines = zero_fill(inv.table("ic_purchase_orders").join(received, ["po_no", "part_id"], "left"), ["received_qty"])
    return (lines.where("received_qty < ordered_qty").join(inv.parts.select("part_id", "vendor_id"), "part_id", "left")
            .select("po_no", "part_id", "vendor_id", "order_date", "ordered_qty", "received_qty",
                    (F.col("ordered_qty") - F.col("received_qty")).alias("open_qty"), "last_receipt"))


def monthly_demand_plan(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Next-year demand bounds spread over the months by each month's share of
    past demand.  Yearly and monthly totals come from one aggregation."""
    inv = Inventory(spark, root)
    sales, months = sale_columns(cfg), [f"month_{m}" for m in range(1, 13)]
    movements = in_years(stock_movements(inv.issues, inv.adjustments).where(eligible_part("part_id", cfg)), cfg)
    totals = movements.groupBy("part_id").agg(
        *[F.sum(F.when(F.year("txn_date") == y, F.col("original_qty"))).alias(c) for y, c in zip(cfg.years, sales)],
        *[F.sum(F.when(F.month("txn_date") == m, F.col("original_qty"))).alias(c) for m, c in enumerate(months, 1)])
    active = zero_fill(matrix_from_totals(inv.parts, totals, cfg, extra=tuple(months)).where("active"), months)
    total = sum((F.col(c) for c in sales[1:]), F.col(sales[0]))
    planned = with_trend(active, sales, cfg).select(
        "part_id", "low_next", "up_next", total.alias("total"), F.posexplode(F.array(*months)).alias("place", "month_qty"))
    planned = planned.withColumn("share", F.try_divide(F.col("month_qty").cast("double"), F.col("total").cast("double")))
    return planned.select("part_id", (F.col("place") + 1).alias("month"), "month_qty", "share",
                          (F.col("share") * F.col("low_next")).alias("low_plan"), (F.col("share") * F.col("up_next")).alias("up_plan"))


def _daily_stock(inv: Inventory) -> DataFrame:
    """``stock_history`` with ``receipt_lines`` and ``issue_lines``, the day's
    receipt and issue rows."""
    rows = None
    for name in LEDGERS:
        one = inv.ledger(name).select("part_id", F.col("txn_date").alias("day"), "original_qty", F.lit(name).alias("ledger"))
        rows = one if rows is None else rows.unionByName(one)
    names = {"issued": "issues", "received": "receipts", "adjusted": "adjustments"}
    days = zero_fill(rows.groupBy("part_id", "day").agg(
        *[F.sum(F.when(F.col("ledger") == ledger, F.col("original_qty"))).alias(c) for c, ledger in names.items()],
        F.count_if(F.col("ledger") == "receipts").alias("receipt_lines"), F.count_if(F.col("ledger") == "issues").alias("issue_lines")), list(names))
    change = F.col("received") - F.col("issued") + F.col("adjusted")
    later = Window.partitionBy("part_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    closing = F.col("on_hand_qty") - F.coalesce(F.sum(change).over(later), F.lit(0))
    return days.join(inv.on_hand.select("part_id", "on_hand_qty"), "part_id").withColumn("closing_qty", closing).select(
        "part_id", "day", *names, (F.col("closing_qty") - change).alias("opening_qty"), "closing_qty", "receipt_lines", "issue_lines")


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Each part's stock before and after every day with movements, counted
    back from the current snapshot."""
    return _daily_stock(Inventory(spark, root)).drop("receipt_lines", "issue_lines")


def lost_demand(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per part and year: days that began without stock and had no issue, and
    what the part would have sold had it run at the same rate on those days too.
    A forecast takes such days for a lack of demand.

    Stock only changes on days with movements, so each of them stands for the
    days up to the next; no calendar is laid out.
    """
    by_day = Window.partitionBy("part_id").orderBy("day")
    history = _daily_stock(Inventory(spark, root)).withColumn("next", F.lead("day").over(by_day)).withColumn("first", F.row_number().over(by_day) == 1)

    def in_year(year: int) -> Column:
        before, end = F.lit(f"{year - 1}-12-31").cast("date"), F.lit(f"{year}-12-31").cast("date")

        def days(after: Column, until: Column) -> Column:
            return F.greatest(F.datediff(F.least(until, end), F.greatest(after, before)), F.lit(0))

        this = F.year("day") == year
        empty = F.when(F.col("closing_qty") <= 0, days(F.col("day"), F.coalesce("next", end))).otherwise(0)
        empty += F.when(F.col("first") & (F.col("opening_qty") <= 0), days(before, F.col("day"))).otherwise(0)
        empty -= F.when(this & (F.col("opening_qty") <= 0) & (F.col("issue_lines") > 0), 1).otherwise(0)
        return F.struct(F.lit(year).alias("year"), F.datediff(end, before).alias("year_days"), empty.cast("bigint").alias("out_days"),
                        F.when(this, F.col("issued")).otherwise(0).alias("issued"))

    years = F.filter(F.array(*map(in_year, cfg.years)), lambda y: F.col("first") | (y["out_days"] != 0) | (y["issued"] != 0))
    totals = (history.where("day IS NOT NULL").select("part_id", F.explode(years).alias("y")).select("part_id", "y.*")
              .groupBy("part_id", "year", "year_days").agg(F.sum("out_days").alias("out_days"), F.sum("issued").alias("issued")))
    full = F.try_divide((F.col("issued") * F.col("year_days")).cast("double"), (F.col("year_days") - F.col("out_days")).cast("double"))
    return totals.select("part_id", "year", "out_days", "issued", full.alias("full_demand"), (full - F.col("issued")).alias("lost_qty"))


def receipt_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, days from running out of stock to the next receipt, and from
    order to receipt."""
    inv = Inventory(spark, root)
    ahead = Window.partitionBy("part_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    relief = F.min(F.when(F.col("receipt_lines") > 0, F.col("day"))).over(ahead)
    shortages = (_daily_stock(inv).withColumn("relief", relief).where("opening_qty > 0 AND issued > 0 AND closing_qty <= 0")
                 .select("part_id", F.lit(True).alias("short"), F.datediff("relief", "day").alias("wait"), F.lit(None).cast("int").alias("lead")))
    leads = (inv.receipts.select("part_id", "txn_date", cited_order().alias("po_no")).where("po_no IS NOT NULL")
             .join(inv.table("ic_purchase_orders"), ["po_no", "part_id"])
             .select("part_id", F.lit(False).alias("short"), F.lit(None).cast("int").alias("wait"), F.datediff("txn_date", "order_date").alias("lead"))
             .where("lead >= 0"))
    return (shortages.unionByName(leads).join(inv.parts.select("part_id", "vendor_id"), "part_id").groupBy("vendor_id").agg(
        F.count_if("short").alias("shortages"), F.count_if(F.col("short") & F.col("wait").isNull()).alias("unrelieved"),
        F.avg("wait").alias("avg_wait_days"), F.count("lead").alias("receipts"), F.avg("lead").alias("avg_lead_days"),
        F.max("lead").cast("bigint").alias("max_lead_days")))


# --- equivalent SQL -----------------------------------------------------------
REORDER_CANDIDATES_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)},
sized AS (
  SELECT c.part_id, c.vendor_id, c.quantity, c.low_annual, t.lead_days,
         CAST(round(c.low_annual * 100) AS HUGEINT) * t.lead_days AS need, CAST(c.quantity AS HUGEINT) * 36500 AS have,
         greatest(coalesce(t.order_multiple, 1), 1) AS pack
  FROM covered c JOIN ic_reorder_terms t ON t.part_id = c.part_id
  WHERE t.lead_days >= 0 AND c.quantity IS NOT NULL)
SELECT part_id, vendor_id, quantity, low_annual, lead_days, CAST(need AS DOUBLE) / 36500 AS lead_demand,
       CAST((greatest(need, 0) - have + 36500 * pack - 1) // (36500 * pack) * pack AS BIGINT) AS order_qty
FROM sized WHERE have < need"""

STOCK_VALUATION_SQL = """
WITH last_receipt AS (
  SELECT part_id, inventory_cost / original_qty AS unit_cost FROM ic_receipts WHERE original_qty > 0
  QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY txn_date DESC, entry_no DESC) = 1),
valued AS (
  SELECT p.vendor_id, o.part_id, o.on_hand_qty, r.unit_cost, o.on_hand_qty * r.unit_cost AS stock_value
  FROM ic_on_hand o LEFT JOIN last_receipt r ON r.part_id = o.part_id LEFT JOIN ic_parts p ON p.part_id = o.part_id)
SELECT 'part' AS level, vendor_id, part_id, 1 AS parts, CAST(unit_cost IS NULL AS BIGINT) AS unpriced, on_hand_qty, unit_cost, stock_value
FROM valued
UNION ALL
SELECT 'vendor', vendor_id, NULL, count(*), count(*) - count(unit_cost), CAST(sum(on_hand_qty) AS BIGINT), NULL, sum(stock_value)
FROM valued GROUP BY vendor_id"""

PURCHASE_PRICE_CHANGE_SQL = """
WITH y AS (SELECT part_id, year(txn_date) AS year, CAST(sum(original_qty) AS BIGINT) AS qty, sum(actual_cost) / sum(original_qty) AS unit_cost
           FROM ic_receipts WHERE original_qty > 0 GROUP BY ALL),
p AS (SELECT a.part_id, a.year, max(b.year) AS prev_year FROM y a LEFT JOIN y b ON b.part_id = a.part_id AND b.year < a.year GROUP BY ALL)
SELECT y.*, p.prev_year, b.unit_cost AS prev_unit_cost, y.unit_cost / nullif(b.unit_cost, 0) AS price_ratio
FROM y JOIN p USING (part_id, year) LEFT JOIN y b ON b.part_id = p.part_id AND b.year = p.prev_year"""

_CITING_RECEIPTS_SQL = "SELECT *, TRY_CAST(regexp_extract(comment, '[0-9]+') AS BIGINT) AS po_no FROM ic_receipts"

OPEN_PURCHASE_ORDERS_SQL = f"""
SELECT o.po_no, o.part_id, any_value(p.vendor_id) AS vendor_id, o.order_date, o.ordered_qty,
       CAST(coalesce(sum(r.original_qty), 0) AS BIGINT) AS received_qty,
       CAST(o.ordered_qty - coalesce(sum(r.original_qty), 0) AS BIGINT) AS open_qty, max(r.txn_date) AS last_receipt
FROM ic_purchase_orders o LEFT JOIN ({_CITING_RECEIPTS_SQL}) r ON r.po_no = o.po_no AND r.part_id = o.part_id
LEFT JOIN ic_parts p ON p.part_id = o.part_id
GROUP BY o.po_no, o.part_id, o.order_date, o.ordered_qty
HAVING coalesce(sum(r.original_qty), 0) < o.ordered_qty"""

MONTHLY_DEMAND_PLAN_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)},
monthly AS (SELECT part_id, month(txn_date) AS month, sum(original_qty) AS q FROM ({DISTINCT_MOVEMENTS_SQL}) m
            WHERE txn_date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31' GROUP BY ALL),
shares AS (
  SELECT b.part_id, m.month, CAST(coalesce(q, 0) AS BIGINT) AS month_qty,
         CAST(coalesce(q, 0) AS DOUBLE) / nullif(sum(coalesce(q, 0)) OVER (PARTITION BY b.part_id), 0) AS share, low_annual, up_annual
  FROM bounds b CROSS JOIN (SELECT unnest(range(1, 13)) AS month) m
  LEFT JOIN monthly x ON x.part_id = b.part_id AND x.month = m.month)
SELECT part_id, month, month_qty, share, share * low_annual AS low_plan, share * up_annual AS up_plan FROM shares"""

_DAILY_STOCK_SQL = """
WITH moves AS (SELECT part_id, txn_date AS day, original_qty AS i, 0 AS r, 0 AS a, 0 AS lines FROM ic_issues
               UNION ALL SELECT part_id, txn_date, 0, original_qty, 0, 1 FROM ic_receipts
               UNION ALL SELECT part_id, txn_date, 0, 0, original_qty, 0 FROM ic_adjustments),
days AS (SELECT part_id, day, sum(i) AS issued, sum(r) AS received, sum(a) AS adjusted, sum(lines) AS receipt_lines FROM moves GROUP BY ALL),
total AS (SELECT part_id, sum(r - i + a) AS net FROM moves GROUP BY part_id)
SELECT d.part_id, d.day, CAST(issued AS BIGINT) AS issued, CAST(received AS BIGINT) AS received, CAST(adjusted AS BIGINT) AS adjusted,
       CAST(o.on_hand_qty - t.net + sum(received - issued + adjusted) OVER upto - (received - issued + adjusted) AS BIGINT) AS opening_qty,
       CAST(o.on_hand_qty - t.net + sum(received - issued + adjusted) OVER upto AS BIGINT) AS closing_qty, receipt_lines
FROM days d JOIN total t ON t.part_id = d.part_id JOIN ic_on_hand o ON o.part_id = d.part_id
WINDOW upto AS (PARTITION BY d.part_id ORDER BY d.day)"""

STOCK_HISTORY_SQL = f"SELECT * EXCLUDE (receipt_lines) FROM ({_DAILY_STOCK_SQL}) s"

LOST_DEMAND_SQL = f"""
WITH history AS ({_DAILY_STOCK_SQL}),
firsts AS (SELECT part_id, arg_min(opening_qty, day) AS opening_qty FROM history GROUP BY part_id),
calendar AS (SELECT part_id, opening_qty, CAST(d AS DATE) AS today FROM firsts, generate_series(DATE '2017-01-01', DATE '2021-12-31', INTERVAL 1 DAY) g(d)),
starts AS (SELECT c.part_id, c.today, coalesce(h.closing_qty, c.opening_qty) AS stock FROM calendar c ASOF LEFT JOIN history h ON h.part_id = c.part_id AND h.day < c.today),
sold AS (SELECT part_id, txn_date, sum(original_qty) AS qty FROM ic_issues GROUP BY ALL),
years AS (SELECT s.part_id, CAST(year(today) AS INT) AS year, count(*) AS days, count(*) FILTER (stock <= 0 AND i.part_id IS NULL) AS out_days,
                 CAST(coalesce(sum(qty), 0) AS BIGINT) AS issued
          FROM starts s LEFT JOIN sold i ON i.part_id = s.part_id AND i.txn_date = s.today GROUP BY ALL)
SELECT part_id, year, out_days, issued, CAST(issued * days AS DOUBLE) / nullif(days - out_days, 0) AS full_demand,
       CAST(issued * days AS DOUBLE) / nullif(days - out_days, 0) - issued AS lost_qty FROM years"""

RECEIPT_LEAD_TIME_SQL = f"""
WITH history AS ({_DAILY_STOCK_SQL}),
waits AS (
  SELECT h.part_id, (SELECT min(n.txn_date) FROM ic_receipts n WHERE n.part_id = h.part_id AND n.txn_date > h.day) - h.day AS wait
  FROM history h WHERE opening_qty > 0 AND issued > 0 AND closing_qty <= 0),
s AS (SELECT vendor_id, count(*) AS shortages, count(*) - count(wait) AS unrelieved, avg(wait) AS avg_wait_days
      FROM waits JOIN ic_parts USING (part_id) GROUP BY vendor_id),
l AS (SELECT p.vendor_id, count(*) AS receipts, avg(txn_date - order_date) AS avg_lead_days, max(txn_date - order_date) AS max_lead_days
      FROM ({_CITING_RECEIPTS_SQL}) r JOIN ic_purchase_orders o ON o.po_no = r.po_no AND o.part_id = r.part_id JOIN ic_parts p ON p.part_id = r.part_id
      WHERE txn_date >= order_date GROUP BY p.vendor_id)
SELECT coalesce(s.vendor_id, l.vendor_id) AS vendor_id, coalesce(shortages, 0) AS shortages, coalesce(unrelieved, 0) AS unrelieved, avg_wait_days,
       coalesce(receipts, 0) AS receipts, avg_lead_days, max_lead_days
FROM s FULL JOIN l ON s.vendor_id IS NOT DISTINCT FROM l.vendor_id"""
