"""Data-quality and reconciliation reports over the stored tables.

They make visible what the forecast silently does with imperfect data:
repeated records merged by the distinct union, movements of ids that match no
master part, ids that differ only in case, snapshot rows without a master
part and the like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.columns import ratio_round, year_window
from stockcast.operators.receipts import receipt_profile
from stockcast.operators.stock import available_quantity_col
from stockcast.plans.forecast import forecast_ctes_sql, stock_forecast_issues_only
from stockcast.plans.reports import RECEIPT_PROFILE_CTE_SQL
from stockcast.sources.schemas import RECORD_COLUMNS
from stockcast.sources.tables import LEDGERS, Inventory


def _tagged_ledgers(inv: Inventory, cols: list[str]) -> DataFrame:
    out = None
    for name in LEDGERS:
        part = inv.ledger(name).select(F.lit(name).alias("ledger"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Master parts without a snapshot row, and snapshot rows for unknown parts."""
    inv = Inventory(spark, root)
    master = inv.parts.select("part_id", F.lit(True).alias("in_master"))
    stock = inv.on_hand.select("part_id", available_quantity_col().alias("stock_qty"),
                               F.lit(True).alias("in_snapshot"))
    both = master.join(stock, "part_id", "full")
    return (both.where(F.col("in_master").isNull() | F.col("in_snapshot").isNull())
            .select("part_id",
                    F.when(F.col("in_snapshot").isNull(), F.lit("no_snapshot"))
                    .otherwise(F.lit("no_master")).alias("side"),
                    F.when(F.col("in_master").isNull(), F.col("stock_qty")).alias("quantity")))


def negative_available_stock(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot parts whose commitments exceed stock on hand plus on order."""
    inv = Inventory(spark, root)
    neg = (inv.on_hand.select("part_id", "on_hand_qty", "on_order_qty", "committed_qty",
                              available_quantity_col().alias("quantity"))
           .where(F.col("quantity") < 0))
    return neg.join(inv.parts.select("part_id", "vendor_id"), "part_id", "left").select(
        "part_id", "on_hand_qty", "on_order_qty", "committed_qty", "quantity", "vendor_id")


def ytd_reconciliation(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """The snapshot's prior-year counters against the ledgers' totals of that
    year, per snapshot part."""
    inv = Inventory(spark, root)
    rows = _tagged_ledgers(inv, ["part_id", "txn_date", "original_qty"]).where(year_window("txn_date", year, 1))
    per_part = rows.groupBy("part_id").agg(*[
        F.sum(F.when(F.col("ledger") == name, F.col("original_qty"))).alias(f"ledger_{name}")
        for name in LEDGERS])
    zero = F.lit(0).cast("bigint")
    out = inv.on_hand.select("part_id", "prior_ytd_issues", "prior_ytd_receipts", "prior_ytd_adjust") \
        .join(per_part, "part_id", "left")
    li = F.coalesce("ledger_issues", zero)
    lr = F.coalesce("ledger_receipts", zero)
    la = F.coalesce("ledger_adjustments", zero)
    di = F.col("prior_ytd_issues") - li
    dr = F.col("prior_ytd_receipts") - lr
    da = F.col("prior_ytd_adjust") - la
    return out.select("part_id", li.alias("ledger_issues"), lr.alias("ledger_receipts"),
                      la.alias("ledger_adjust"), di.alias("diff_issues"), dr.alias("diff_receipts"),
                      da.alias("diff_adjust"), ((di == 0) & (dr == 0) & (da == 0)).alias("matches"))


def part_ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """Per part and calendar year, every stored year: issued, received and
    adjusted quantity, the net movement and the number of ledger lines."""
    inv = Inventory(spark, root)
    rows = _tagged_ledgers(inv, ["part_id", "txn_date", "original_qty"])
    zero = F.lit(0).cast("bigint")
    sums = {name: F.coalesce(F.sum(F.when(F.col("ledger") == name, F.col("original_qty"))), zero)
            for name in LEDGERS}
    agg = rows.groupBy("part_id", F.year("txn_date").alias("year")).agg(
        sums["issues"].alias("issued"), sums["receipts"].alias("received"),
        sums["adjustments"].alias("adjusted"), F.count(F.lit(1)).alias("lines"))
    return agg.select("part_id", F.col("year").cast("int").alias("year"), "issued", "received", "adjusted",
                      (F.col("received") - F.col("issued") + F.col("adjusted")).alias("net"), "lines")


def vendor_receipt_frequency(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vendor: parts with a receipt profile, receipt lines and quantity
    over the window, and lines per part and year."""
    inv = Inventory(spark, root)
    prof = receipt_profile(inv.parts, inv.receipts, cfg)
    lines = sum((F.col(f"num_rcpt_{y}") for y in cfg.years[1:]), F.col(f"num_rcpt_{cfg.first_year}"))
    qty = sum((F.col(f"rcpt_{y}") for y in cfg.years[1:]), F.col(f"rcpt_{cfg.first_year}"))
    agg = prof.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("parts"),
                                        F.sum(lines).alias("receipt_lines_5y"),
                                        F.sum(qty).alias("receipt_qty_5y"))
    return agg.select("vendor_id", "parts", "receipt_lines_5y", "receipt_qty_5y",
                      ratio_round(F.col("receipt_lines_5y"), F.lit(cfg.n_years) * F.col("parts"), 2)
                      .alias("avg_lines_per_part_year"))


def parts_without_receipts(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active issues-only forecast parts with no receipt profile, and how many
    receipt lines they have at any date."""
    inv = Inventory(spark, root)
    forecast = stock_forecast_issues_only(spark, root, cfg).select("part_id")
    prof = receipt_profile(inv.parts, inv.receipts, cfg).select("part_id")
    ever = inv.receipts.groupBy("part_id").agg(F.count(F.lit(1)).alias("receipt_lines_ever"))
    return (forecast.join(prof, "part_id", "left_anti")
            .join(inv.parts.select("part_id", "vendor_id"), "part_id", "left")
            .join(ever, "part_id", "left")
            .select("part_id", "vendor_id",
                    F.coalesce("receipt_lines_ever", F.lit(0).cast("bigint")).alias("receipt_lines_ever")))


def duplicate_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records stored more than once in a ledger, and issue records copied
    into the adjustment ledger.

    Records are counted first, grouped on all twelve record columns, so one busy
    part does not concentrate in one task.  Entry numbers are fetched only for the
    few that are repeated.
    """
    inv, keys = Inventory(spark, root), RECORD_COLUMNS
    rows = _tagged_ledgers(inv, keys + ["entry_no"])
    held = {name: F.count_if(F.col("ledger") == name) for name in LEDGERS}
    repeated = (rows.groupBy(*keys).agg(*[n.alias(f"n_{name}") for name, n in held.items()])
                .where("greatest(n_issues, n_receipts, n_adjustments) > 1 OR n_issues > 0 AND n_adjustments > 0").select(*keys))
    again = rows.join(repeated, [rows[k].eqNullSafe(repeated[k]) for k in keys], "left_semi")
    entries = again.groupBy(*keys).agg(*[F.array_sort(F.collect_list(F.when(F.col("ledger") == name, F.col("entry_no")))).alias(name) for name in LEDGERS])
    both = F.when((F.size("issues") > 0) & (F.size("adjustments") > 0), F.array_sort(F.concat("issues", "adjustments")))
    groups = F.array(*[F.struct(F.lit(name).alias("ledger"), F.col(name).alias("entry_nos")) for name in LEDGERS],
                     F.struct(F.lit("issues+adjustments").alias("ledger"), both.alias("entry_nos")))
    return (entries.select("part_id", "txn_date", "original_qty", "comment", F.explode(F.filter(groups, lambda g: F.size(g["entry_nos"]) > 1)).alias("g"))
            .select("g.ledger", "part_id", "txn_date", "original_qty", "comment", F.size("g.entry_nos").cast("bigint").alias("copies"), "g.entry_nos"))


def _normal_id(col: str) -> F.Column:
    """Id without surrounding blanks, in upper case (full Unicode mapping)."""
    return F.upper(F.trim(F.col(col)))


def orphan_movements(spark: SparkSession, root: str) -> DataFrame:
    """Ledger part ids with no exact master part, their rows and quantity, and
    the master id they equal once blanks and case are ignored."""
    inv = Inventory(spark, root)
    per_id = (_tagged_ledgers(inv, ["part_id", "original_qty"])
              .groupBy("ledger", "part_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("original_qty").alias("qty")))
    master = inv.parts.select("part_id")
    orphans = per_id.join(master, "part_id", "left_anti")
    near = (master.groupBy(_normal_id("part_id").alias("normal_id"))
            .agg(F.min("part_id").alias("near_match")))
    return (orphans.withColumn("normal_id", _normal_id("part_id"))
            .join(near, "normal_id", "left")
            .select("ledger", "part_id", "rows", "qty", "near_match"))


def part_id_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Master ids that collide once surrounding blanks and case are ignored."""
    parts = Inventory(spark, root).parts
    return (parts.groupBy(_normal_id("part_id").alias("normal_id"))
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("part_id")).alias("variants"))
            .where(F.col("n") >= 2).select("normal_id", "variants"))


def ledger_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct records of each ledger, in one pass each:
    records are grouped once and both figures are read from the groups."""
    inv = Inventory(spark, root)
    out = None
    for name in LEDGERS:
        groups = inv.ledger(name).groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
        one = groups.agg(F.coalesce(F.sum("c"), F.lit(0).cast("bigint")).alias("rows"),
                         F.count(F.lit(1)).alias("distinct_records")) \
            .select(F.lit(name).alias("ledger"), "rows", "distinct_records")
        out = one if out is None else out.unionByName(one)
    return out


def vendor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Vendor ids whose parts carry more than one remit name."""
    parts = Inventory(spark, root).parts
    return (parts.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("parts"), F.array_sort(F.collect_set("vendor_name")).alias("names"))
            .where(F.size("names") >= 2))



# --- equivalent SQL -----------------------------------------------------------
_TAGGED_LEDGERS_SQL = ("SELECT 'issues' AS ledger, * FROM ic_issues UNION ALL "
                       "SELECT 'receipts', * FROM ic_receipts UNION ALL "
                       "SELECT 'adjustments', * FROM ic_adjustments")

SNAPSHOT_COVERAGE_SQL = """
SELECT p.part_id, 'no_snapshot' AS side, CAST(NULL AS BIGINT) AS quantity FROM ic_parts p
WHERE NOT EXISTS (SELECT 1 FROM ic_on_hand o WHERE o.part_id = p.part_id)
UNION ALL
SELECT o.part_id, 'no_master', o.on_hand_qty + o.on_order_qty - o.committed_qty FROM ic_on_hand o
WHERE NOT EXISTS (SELECT 1 FROM ic_parts p WHERE p.part_id = o.part_id)"""

NEGATIVE_AVAILABLE_STOCK_SQL = """
SELECT o.part_id, o.on_hand_qty, o.on_order_qty, o.committed_qty,
       o.on_hand_qty + o.on_order_qty - o.committed_qty AS quantity, p.vendor_id
FROM ic_on_hand o LEFT JOIN ic_parts p ON p.part_id = o.part_id
WHERE o.on_hand_qty + o.on_order_qty - o.committed_qty < 0"""

YTD_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT part_id,
         sum(CASE WHEN ledger = 'issues' THEN original_qty END) AS li,
         sum(CASE WHEN ledger = 'receipts' THEN original_qty END) AS lr,
         sum(CASE WHEN ledger = 'adjustments' THEN original_qty END) AS la
  FROM ({_TAGGED_LEDGERS_SQL}) l WHERE txn_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
  GROUP BY part_id)
SELECT o.part_id, CAST(coalesce(li, 0) AS BIGINT) AS ledger_issues, CAST(coalesce(lr, 0) AS BIGINT) AS ledger_receipts,
       CAST(coalesce(la, 0) AS BIGINT) AS ledger_adjust,
       CAST(o.prior_ytd_issues - coalesce(li, 0) AS BIGINT) AS diff_issues,
       CAST(o.prior_ytd_receipts - coalesce(lr, 0) AS BIGINT) AS diff_receipts,
       CAST(o.prior_ytd_adjust - coalesce(la, 0) AS BIGINT) AS diff_adjust,
       (o.prior_ytd_issues = coalesce(li, 0) AND o.prior_ytd_receipts = coalesce(lr, 0)
        AND o.prior_ytd_adjust = coalesce(la, 0)) AS matches
FROM ic_on_hand o LEFT JOIN s ON s.part_id = o.part_id"""

PART_LEDGER_HISTORY_SQL = f"""
SELECT part_id, CAST(year(txn_date) AS INTEGER) AS year,
       CAST(coalesce(sum(CASE WHEN ledger = 'issues' THEN original_qty END), 0) AS BIGINT) AS issued,
       CAST(coalesce(sum(CASE WHEN ledger = 'receipts' THEN original_qty END), 0) AS BIGINT) AS received,
       CAST(coalesce(sum(CASE WHEN ledger = 'adjustments' THEN original_qty END), 0) AS BIGINT) AS adjusted,
       CAST(coalesce(sum(CASE WHEN ledger = 'receipts' THEN original_qty END), 0)
          - coalesce(sum(CASE WHEN ledger = 'issues' THEN original_qty END), 0)
          + coalesce(sum(CASE WHEN ledger = 'adjustments' THEN original_qty END), 0) AS BIGINT) AS net,
       count(*) AS lines
FROM ({_TAGGED_LEDGERS_SQL}) l GROUP BY part_id, year(txn_date)"""

LEDGER_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS ledger, (SELECT count(*) FROM ic_{name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(RECORD_COLUMNS)} FROM ic_{name}) d) AS distinct_records"
    for name in LEDGERS)

ORPHAN_MOVEMENTS_SQL = f"""
WITH g AS (SELECT ledger, part_id, count(*) AS rows, CAST(sum(original_qty) AS BIGINT) AS qty
           FROM ({_TAGGED_LEDGERS_SQL}) l GROUP BY ledger, part_id)
SELECT g.ledger, g.part_id, g.rows, g.qty,
       (SELECT min(p.part_id) FROM ic_parts p WHERE upper(trim(p.part_id)) = upper(trim(g.part_id))) AS near_match
FROM g WHERE NOT EXISTS (SELECT 1 FROM ic_parts p WHERE p.part_id = g.part_id)"""

VENDOR_NAME_VARIANTS_SQL = """
SELECT vendor_id, count(*) AS parts,
       list_sort(list(DISTINCT vendor_name) FILTER (WHERE vendor_name IS NOT NULL)) AS names
FROM ic_parts WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(DISTINCT vendor_name) >= 2"""

PART_ID_CASE_CONFLICTS_SQL = """
SELECT upper(trim(part_id)) AS normal_id, list_sort(list(part_id)) AS variants
FROM ic_parts GROUP BY upper(trim(part_id)) HAVING count(*) >= 2"""

VENDOR_RECEIPT_FREQUENCY_SQL = f"""WITH {RECEIPT_PROFILE_CTE_SQL},
g AS (SELECT vendor_id, count(*) AS parts,
             CAST(sum(num_rcpt_2017 + num_rcpt_2018 + num_rcpt_2019 + num_rcpt_2020 + num_rcpt_2021) AS BIGINT) AS l,
             CAST(sum(rcpt_2017 + rcpt_2018 + rcpt_2019 + rcpt_2020 + rcpt_2021) AS BIGINT) AS q
      FROM rp GROUP BY vendor_id)
SELECT vendor_id, parts, l AS receipt_lines_5y, q AS receipt_qty_5y,
       CAST((200 * CAST(l AS HUGEINT) + 5 * parts) // (10 * parts) AS DOUBLE) / 100 AS avg_lines_per_part_year
FROM g"""

PARTS_WITHOUT_RECEIPTS_SQL = f"""WITH {forecast_ctes_sql("SELECT * FROM ic_issues")},
{RECEIPT_PROFILE_CTE_SQL},
ever AS (SELECT part_id, count(*) AS n FROM ic_receipts GROUP BY part_id)
SELECT c.part_id, c.vendor_id, coalesce(e.n, 0) AS receipt_lines_ever
FROM covered c LEFT JOIN ever e ON e.part_id = c.part_id
WHERE NOT EXISTS (SELECT 1 FROM rp WHERE rp.part_id = c.part_id)"""

DUPLICATE_LEDGER_ROWS_SQL = f"""
WITH per_ledger AS (
  SELECT ledger, {", ".join(RECORD_COLUMNS)}, count(*) AS copies, list_sort(list(entry_no)) AS entry_nos
  FROM ({_TAGGED_LEDGERS_SQL}) l GROUP BY ledger, {", ".join(RECORD_COLUMNS)})
SELECT ledger, part_id, txn_date, original_qty, comment, copies, entry_nos FROM per_ledger WHERE copies >= 2
UNION ALL
SELECT 'issues+adjustments', i.part_id, i.txn_date, i.original_qty, i.comment, i.copies + a.copies,
       list_sort(list_concat(i.entry_nos, a.entry_nos))
FROM per_ledger i JOIN per_ledger a
  ON i.ledger = 'issues' AND a.ledger = 'adjustments'
 AND {" AND ".join(f"i.{c} IS NOT DISTINCT FROM a.{c}" for c in RECORD_COLUMNS)}"""
