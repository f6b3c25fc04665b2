"""Purchasing reports.

``inventory_detail`` is the purchasing report's full inner table: the
issues-only forecast, the service statistics, the vendor and the receipt
profile of every active part.  ``inventory_report`` keeps its 13 purchasing
columns, ``inventory_report_vendor`` one vendor prefix, and
``vendor_reports`` all four report sections at once: each row is tagged with
every group whose prefix starts its vendor id and exploded, so the report is
computed once instead of once per section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.columns import eligible_part, starts_with_ignore_case, year_window
from stockcast.operators.demand import annual_totals, matrix_from_totals, sale_columns
from stockcast.operators.receipts import receipt_profile as build_receipt_profile
from stockcast.operators.service import (SERVICE_STATS_CTE_SQL, service_moment_aggs, service_stat_columns,
                                         service_stats as build_service_stats, weighted_issues)
from stockcast.plans.forecast import EXCLUDED_PREFIX_SQL, FORECAST_SELECT_SQL, forecast_ctes_sql
from stockcast.operators.stock import attach_stock, days_of_cover_col
from stockcast.operators.trend import with_trend
from stockcast.sources.tables import Inventory


def report_columns(cfg: ForecastConfig) -> list[str]:
    """The 13 purchasing columns; the two newest years come newest first."""
    last, prev = cfg.last_year, cfg.last_year - 1
    return ["part_id", "description", "quantity", "avg_annual_sale", f"sale_{last}", f"sale_{prev}",
            "avg_service_qty", "max_service", "min_service", "vendor_id",
            "avg_annual_num_receipt", f"num_rcpt_{last}", f"num_rcpt_{prev}"]


def detail_from_tables(parts: DataFrame, issues: DataFrame, receipts: DataFrame, on_hand: DataFrame,
                       invoices: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 37-column inner report from the five input tables.

    The issue ledger is scanned once: one aggregation per part gives both the
    yearly demand and the service moments (``issue_profile``).  Every join
    is on part_id against one row per part, so the row count is that of the
    issues-only forecast and no zero fill happens after the joins: parts
    without a receipt profile keep NULL receipt columns.
    """
    sales = sale_columns(cfg)
    active = matrix_from_totals(parts, issue_profile(issues, invoices, cfg), cfg,
                                extra=SERVICE_MOMENTS).where("active")
    fitted = attach_stock(with_trend(active, sales, cfg), on_hand).withColumns(service_stat_columns())
    profile = build_receipt_profile(parts, receipts, cfg).drop("vendor_id")
    rcpt = [f"rcpt_{y}" for y in cfg.years]
    num = [f"num_rcpt_{y}" for y in cfg.years]
    joined = fitted.join(profile, "part_id", "left")
    return joined.select(
        "part_id", "description", "quantity",
        days_of_cover_col("quantity", "up_next", cfg.days_per_year).alias("up_days_remaining"),
        days_of_cover_col("quantity", "low_next", cfg.days_per_year).alias("low_days_remaining"),
        F.col("mean_annual").alias("avg_annual_sale"),
        F.col("up_next").alias("up_annual"), F.col("low_next").alias("low_annual"),
        F.col("up_mean").alias("up_avg"), F.col("low_mean").alias("low_avg"),
        *sales, "slope", "intercept", "r2", "std_error",
        "avg_service_qty", "var_service", "max_service", "min_service",
        "vendor_id", "vendor_name", "avg_annual_receipt", *rcpt, "avg_annual_num_receipt", *num)


SERVICE_MOMENTS = ("total_service", "n_qty", "s1", "s2", "max_service", "min_service")


def issue_profile(issues: DataFrame, invoices: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Per eligible part, from one pass over the issue ledger: yearly demand
    over the window (every stored row once) and the service moments (each
    row weighted by the invoice rows holding its cited number, any date)."""
    weighted = weighted_issues(issues.where(eligible_part("part_id", cfg)), invoices, keep=("txn_date",))
    year = F.year("txn_date")
    in_window = year_window("txn_date", cfg.first_year, cfg.n_years)
    sales = [F.sum(F.when(in_window & (year == y), F.col("original_qty"))).alias(f"sale_{y}")
             for y in cfg.years]
    return weighted.groupBy("part_id").agg(*sales, *service_moment_aggs())


def inventory_detail(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Issues-only forecast plus service statistics, vendor and receipt
    profile per active part (37 columns)."""
    inv = Inventory(spark, root)
    return detail_from_tables(inv.parts, inv.issues, inv.receipts, inv.on_hand, inv.invoices, cfg)


def report_from_detail(detail: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    return detail.select(*report_columns(cfg))


def inventory_report(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 13-column purchasing report over all vendors."""
    return report_from_detail(inventory_detail(spark, root, cfg), cfg)


def filter_vendor(report: DataFrame, prefix: str) -> DataFrame:
    """Rows whose vendor id starts with ``prefix`` ignoring case; the prefix
    is literal text.  An empty prefix keeps every row, NULL vendors too."""
    if prefix == "":
        return report
    return report.where(starts_with_ignore_case("vendor_id", prefix))


def inventory_report_vendor(spark: SparkSession, root: str, prefix: str = "LSA",
                            cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The purchasing report for one vendor prefix."""
    return filter_vendor(inventory_report(spark, root, cfg), prefix)


def tag_report_groups(report: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """One row per (group, report row): every row in ``all``, and again in
    each group whose code starts its vendor id.  The group list is a fixed
    handful of literals, so this is a projection and an explode, no join."""
    tags = F.array(F.lit("all"), *[F.when(starts_with_ignore_case("vendor_id", g), F.lit(g))
                                   for g in groups])
    return (report.withColumn("report_group", F.explode(F.array_compact(tags)))
            .select("report_group", *report.columns))


def vendor_reports(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """All report sections (all, RFD, LSA, ACR) in one result."""
    return tag_report_groups(inventory_report(spark, root, cfg), cfg.vendor_groups)


def vendor_group_summary(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Size of each report section: parts, parts with a snapshot row, summed
    available stock and summed newest-year demand."""
    last = f"sale_{cfg.last_year}"
    return (vendor_reports(spark, root, cfg).groupBy("report_group").agg(
        F.count(F.lit(1)).alias("parts"),
        F.count("quantity").alias("with_stock"),
        F.sum("quantity").alias("quantity"),
        F.sum(last).alias("demand_2021")))


def annual_receipts(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Received quantity and number of receipt lines per exact part_id and
    year of the window; repeated lines count."""
    totals = annual_totals(Inventory(spark, root).receipts, cfg, "receipt_qty", "receipt_lines")
    return totals.select("part_id", F.col("year").cast("int").alias("year"), "receipt_qty", "receipt_lines")


def receipt_profile(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Five-year receipt matrix per eligible part with yearly means."""
    inv = Inventory(spark, root)
    return build_receipt_profile(inv.parts, inv.receipts, cfg)


def service_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per part: service count, mean, population variance, max and min."""
    inv = Inventory(spark, root)
    return build_service_stats(inv.issues, inv.invoices)


# --- equivalent SQL -----------------------------------------------------------
_YEARS = range(2017, 2022)

RECEIPT_PROFILE_CTE_SQL = f"""
rcpt_yearly AS (
  SELECT part_id, year(txn_date) AS y, sum(original_qty) AS q, count(*) AS n FROM ic_receipts
  WHERE txn_date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31' GROUP BY part_id, year(txn_date)),
rcpt_matrix AS (
  SELECT p.part_id, p.vendor_id,
         {", ".join(f"CAST(coalesce(r{y}.q, 0) AS BIGINT) AS rcpt_{y}" for y in _YEARS)},
         {", ".join(f"CAST(coalesce(r{y}.n, 0) AS BIGINT) AS num_rcpt_{y}" for y in _YEARS)}
  FROM ic_parts p
  {" ".join(f"LEFT JOIN rcpt_yearly r{y} ON r{y}.part_id = p.part_id AND r{y}.y = {y}" for y in _YEARS)}
  WHERE NOT {EXCLUDED_PREFIX_SQL}),
rp AS (
  SELECT *, round(CAST({" + ".join(f"rcpt_{y}" for y in _YEARS)} AS DOUBLE) / 5, 2) AS avg_annual_receipt,
         round(CAST({" + ".join(f"num_rcpt_{y}" for y in _YEARS)} AS DOUBLE) / 5, 2) AS avg_annual_num_receipt
  FROM rcpt_matrix WHERE {" OR ".join(f"rcpt_{y} <> 0" for y in _YEARS)})"""

RECEIPT_PROFILE_SQL = f"""WITH {RECEIPT_PROFILE_CTE_SQL}
SELECT part_id, vendor_id, {", ".join(f"rcpt_{y}" for y in _YEARS)}, {", ".join(f"num_rcpt_{y}" for y in _YEARS)},
       avg_annual_receipt, avg_annual_num_receipt FROM rp"""

ANNUAL_RECEIPTS_SQL = """
SELECT part_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(sum(original_qty) AS BIGINT) AS receipt_qty,
       count(*) AS receipt_lines
FROM ic_receipts WHERE txn_date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31'
GROUP BY part_id, year(txn_date)"""

INVENTORY_DETAIL_CTE_SQL = f"""{forecast_ctes_sql("SELECT * FROM ic_issues")},
{SERVICE_STATS_CTE_SQL},
{RECEIPT_PROFILE_CTE_SQL},
detail AS (
  SELECT {", ".join("c." + c for c in FORECAST_SELECT_SQL.split(", "))},
         s.avg_service_qty, s.var_service, s.max_service, s.min_service, c.vendor_id, c.vendor_name,
         rp.avg_annual_receipt, {", ".join(f"rp.rcpt_{y}" for y in _YEARS)}, rp.avg_annual_num_receipt,
         {", ".join(f"rp.num_rcpt_{y}" for y in _YEARS)}
  FROM covered c LEFT JOIN svc s ON s.part_id = c.part_id LEFT JOIN rp ON rp.part_id = c.part_id),
report AS (
  SELECT part_id, description, quantity, avg_annual_sale, sale_2021, sale_2020, avg_service_qty, max_service,
         min_service, vendor_id, avg_annual_num_receipt, num_rcpt_2021, num_rcpt_2020
  FROM detail)"""

INVENTORY_DETAIL_SQL = f"WITH {INVENTORY_DETAIL_CTE_SQL}\nSELECT * FROM detail"
INVENTORY_REPORT_SQL = f"WITH {INVENTORY_DETAIL_CTE_SQL}\nSELECT * FROM report"
INVENTORY_REPORT_VENDOR_SQL = f"WITH {INVENTORY_DETAIL_CTE_SQL}\nSELECT * FROM report WHERE vendor_id ILIKE 'LSA%'"

VENDOR_REPORTS_CTE_SQL = f"""{INVENTORY_DETAIL_CTE_SQL},
sections AS (
  SELECT 'all' AS report_group, * FROM report
  UNION ALL SELECT 'RFD', * FROM report WHERE vendor_id ILIKE 'RFD%'
  UNION ALL SELECT 'LSA', * FROM report WHERE vendor_id ILIKE 'LSA%'
  UNION ALL SELECT 'ACR', * FROM report WHERE vendor_id ILIKE 'ACR%')"""

VENDOR_REPORTS_SQL = f"WITH {VENDOR_REPORTS_CTE_SQL}\nSELECT * FROM sections"

VENDOR_GROUP_SUMMARY_SQL = f"""WITH {VENDOR_REPORTS_CTE_SQL}
SELECT report_group, count(*) AS parts, count(quantity) AS with_stock, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sale_2021) AS BIGINT) AS demand_2021
FROM sections GROUP BY report_group"""

