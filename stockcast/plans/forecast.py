"""Demand forecast jobs.

``stock_forecast`` is the flagship: for every active part it reports five
yearly demand totals (distinct union of issues and adjustments), the trend,
the demand bounds, the available stock and how many days that stock lasts.
The other jobs in this module are views of the same plan: its stages on their
own (``demand_matrix``, ``trend_fit``, ``demand_bounds``, ``days_of_cover``),
the issues-only definition used by the purchasing report, other year windows,
a back-test of the bounds and purchasing review lists.

Each job takes the Spark session and the folder of stored tables, and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.operators.demand import (annual_totals, any_nonzero, demand_matrix as build_matrix, eligible_parts,
                                        matrix_from_totals, records, sale_columns, stock_movements as distinct_movements,
                                        zero_fill)
from stockcast.functions.columns import eligible_part, year_window
from stockcast.operators.stock import attach_stock, available_quantity_col, days_of_cover_col
from stockcast.operators.trend import with_trend
from stockcast.sources.tables import Inventory

def forecast_from_movements(parts: DataFrame, movements: DataFrame, on_hand: DataFrame,
                            cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 19-column forecast for any definition of demand movements.

    Plan: movements are totalled per part (one shuffle, partial aggregation
    on the map side), joined to the eligible master parts, filtered to active
    parts, fitted by a projection, and joined to the snapshot.  Both joins
    are on part_id against one row per part, so the totals' partitioning is
    reused and adaptive execution broadcasts a side only when its measured
    size allows.
    """
    return forecast_from_matrix(build_matrix(parts, movements, cfg), on_hand, cfg)


def forecast_from_totals(parts: DataFrame, totals: DataFrame, on_hand: DataFrame,
                         cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The forecast from yearly demand totals already in wide form, such as
    those kept current by a streaming aggregation."""
    return forecast_from_matrix(matrix_from_totals(parts, totals, cfg), on_hand, cfg)


def forecast_from_matrix(matrix: DataFrame, on_hand: DataFrame, cfg: ForecastConfig,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """The forecast columns of the active rows of a demand matrix, followed
    by any ``extra`` matrix columns (such as the vendor)."""
    sales = sale_columns(cfg)
    fitted = with_trend(matrix.where("active"), sales, cfg)
    stocked = attach_stock(fitted, on_hand)
    return stocked.select(
        "part_id", "description", "quantity",
        days_of_cover_col("quantity", "up_next", cfg.days_per_year).alias("up_days_remaining"),
        days_of_cover_col("quantity", "low_next", cfg.days_per_year).alias("low_days_remaining"),
        F.col("mean_annual").alias("avg_annual_sale"),
        F.col("up_next").alias("up_annual"), F.col("low_next").alias("low_annual"),
        F.col("up_mean").alias("up_avg"), F.col("low_mean").alias("low_avg"),
        *sales, "slope", "intercept", "r2", "std_error", *extra)


def stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Distinct union of stored issue and adjustment records, every date."""
    inv = Inventory(spark, root)
    return distinct_movements(inv.issues, inv.adjustments)


def annual_demand(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signed demand and record count per exact part_id and year, from the
    distinct union of issues and adjustments."""
    inv = Inventory(spark, root)
    return annual_totals(distinct_movements(inv.issues, inv.adjustments), cfg)


def annual_demand_issues(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Issue quantity and row count per exact part_id and year; every stored
    issue row counts, repeats included."""
    return annual_totals(Inventory(spark, root).issues, cfg)


def demand_matrix(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zero-filled yearly demand of every eligible master part, with the
    activity flag, before parts without demand are dropped."""
    inv = Inventory(spark, root)
    m = build_matrix(inv.parts, distinct_movements(inv.issues, inv.adjustments), cfg)
    return m.select("part_id", *sale_columns(cfg), "active")


def part_filter_audit(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Why each master part is kept or left out of the forecast."""
    inv = Inventory(spark, root)
    m = build_matrix(inv.parts, distinct_movements(inv.issues, inv.adjustments), cfg)
    flags = m.select("part_id", "active")
    return (inv.parts.select("part_id").join(flags, "part_id", "left")
            .select("part_id",
                    F.when(~eligible_part("part_id", cfg), F.lit("excluded_prefix"))
                    .when(F.col("active"), F.lit("kept"))
                    .otherwise(F.lit("inactive")).alias("status")))


def _fitted(spark: SparkSession, root: str, cfg: ForecastConfig) -> DataFrame:
    inv = Inventory(spark, root)
    active = build_matrix(inv.parts, distinct_movements(inv.issues, inv.adjustments), cfg).where("active")
    return with_trend(active, sale_columns(cfg), cfg)


def trend_fit(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Least-squares fit of each active part's yearly demand."""
    return _fitted(spark, root, cfg).select(
        "part_id", *sale_columns(cfg), "slope", "intercept", "sse", "sst", "r2", "std_error")


def demand_bounds(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Next-year demand bounds from the trend and bounds around the mean."""
    return _fitted(spark, root, cfg).select(
        "part_id", F.col("mean_annual").alias("avg_annual_sale"),
        F.col("up_next").alias("up_annual"), F.col("low_next").alias("low_annual"),
        F.col("up_mean").alias("up_avg"), F.col("low_mean").alias("low_avg"))


def days_of_cover(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Available stock of each active part and the days it lasts at the upper
    and lower annual demand bounds."""
    stocked = attach_stock(_fitted(spark, root, cfg), Inventory(spark, root).on_hand)
    return stocked.select(
        "part_id", "quantity", F.col("up_next").alias("up_annual"), F.col("low_next").alias("low_annual"),
        days_of_cover_col("quantity", "up_next", cfg.days_per_year).alias("up_days_remaining"),
        days_of_cover_col("quantity", "low_next", cfg.days_per_year).alias("low_days_remaining"))


def stock_forecast(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flagship forecast: demand from the distinct union of issues and
    adjustments, trend, bounds, available stock and days of cover."""
    inv = Inventory(spark, root)
    return forecast_from_movements(inv.parts, distinct_movements(inv.issues, inv.adjustments),
                                   inv.on_hand, cfg)


def stock_forecast_issues_only(spark: SparkSession, root: str,
                               cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The forecast with demand from every stored issue row (the purchasing
    report's definition); adjustments are ignored and repeats count."""
    inv = Inventory(spark, root)
    return forecast_from_movements(inv.parts, inv.issues, inv.on_hand, cfg)


def forecast_window(spark: SparkSession, root: str, first_year: int = 2018, n_years: int = 4,
                    t_trend: float = 1.061, t_mean: float = 1.886,
                    cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trend and bounds for another run of years and other multipliers."""
    window = cfg.with_window(first_year, n_years, t_trend, t_mean)
    return _fitted(spark, root, window).select(
        "part_id", "slope", "intercept", "r2", "mean_annual",
        "up_next", "low_next", "up_mean", "low_mean")


def forecast_backtest(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fit on the years before the last, bound the last year and check
    whether its actual demand fell inside the bounds.  One matrix of all years
    serves both, so each ledger is read once."""
    fit_cfg = cfg.with_window(cfg.first_year, cfg.n_years - 1, 1.061, 1.886)
    inv = Inventory(spark, root)
    fit_years, target = sale_columns(fit_cfg), cfg.last_year
    matrix = build_matrix(inv.parts, distinct_movements(inv.issues, inv.adjustments), cfg)
    out = with_trend(matrix.where(any_nonzero(fit_years)), fit_years, fit_cfg).withColumn("actual", F.col(f"sale_{target}"))
    low, up, act = F.col("low_next"), F.col("up_next"), F.col("actual").cast("double")
    inside = (low <= act) & (act <= up)
    miss = (F.when(inside, F.lit(0.0))
            .when(act < low, act - low)
            .otherwise(act - up))
    return out.select("part_id", "up_next", "low_next", F.col("actual").alias(f"actual_{target}"),
                      inside.alias("inside"), miss.alias("miss"))


def available_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Available stock per snapshot row, and whether the master knows the part."""
    inv = Inventory(spark, root)
    known = inv.parts.select("part_id").withColumn("in_master", F.lit(True))
    return (inv.on_hand.select("part_id", available_quantity_col().alias("quantity"))
            .join(known, "part_id", "left")
            .select("part_id", "quantity", F.coalesce("in_master", F.lit(False)).alias("in_master")))


def stockout_risk(spark: SparkSession, root: str, days: int = 60,
                  cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active parts whose stock runs out within ``days`` at the high demand
    bound, or is already gone while demand is expected."""
    f = stock_forecast(spark, root, cfg)
    up = F.col("up_days_remaining")
    soon = up.isNotNull() & (up >= 0) & (up <= days)
    gone = (F.col("quantity") <= 0) & (F.col("up_annual") > 0)
    return f.where(soon | F.coalesce(gone, F.lit(False))).select(
        "part_id", "quantity", "up_annual", "up_days_remaining", "low_days_remaining")


def top_demand_parts(spark: SparkSession, root: str, k: int = 100,
                     cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The k active parts with the largest total demand over the window.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: every task keeps
    its own k best rows and only those reach the final merge.
    """
    f = stock_forecast(spark, root, cfg)
    total = sum((F.col(c) for c in sale_columns(cfg)[1:]), F.col(sale_columns(cfg)[0]))
    top = (f.select("part_id", total.alias("total"), "quantity", "low_days_remaining")
           .orderBy(F.col("total").desc(), F.col("part_id").asc()).limit(k))
    # At most k rows reach this window, so one partition is enough.
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("part_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "part_id", "total", "quantity", "low_days_remaining")


def demand_definition_diff(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per eligible part and year, demand from the distinct union of issues
    and adjustments against demand from issues alone."""
    inv = Inventory(spark, root)
    known = eligible_parts(inv.parts, cfg).select("part_id")
    union = annual_totals(distinct_movements(inv.issues, inv.adjustments)
                          .where(eligible_part("part_id", cfg)), cfg, "union_qty", "union_rows")
    issues = annual_totals(records(inv.issues).where(eligible_part("part_id", cfg)), cfg,
                           "issues_qty", "issue_rows")
    both = (union.join(issues, ["part_id", "year"], "full")
            .join(known, "part_id", "left_semi"))
    both = zero_fill(both, ["union_qty", "issues_qty"])
    return (both.where((F.col("union_qty") != 0) | (F.col("issues_qty") != 0))
            .select("part_id", F.col("year").cast("int").alias("year"), "union_qty", "issues_qty",
                    (F.col("union_qty") - F.col("issues_qty")).alias("diff")))


def vendor_demand_trend(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The trend fitted to each vendor's summed yearly demand.

    Parts are first reduced to their yearly totals, so the vendor grouping
    shuffles one row per active part, and a vendor owning most parts is
    combined on the map side before the shuffle.
    """
    inv = Inventory(spark, root)
    sales = sale_columns(cfg)
    active = build_matrix(inv.parts, distinct_movements(inv.issues, inv.adjustments), cfg).where("active")
    grouped = active.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("parts"), *[F.sum(c).alias(c) for c in sales])
    fitted = with_trend(grouped, sales, cfg)
    return fitted.select("vendor_id", "parts", *sales, "slope", "intercept", "r2", "std_error",
                         F.col("up_next").alias("up_annual"), F.col("low_next").alias("low_annual"))


def vendor_stock_cover(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vendor: active parts, parts with a snapshot row, their summed
    available stock and summed next-year demand bounds (both over the parts
    with a snapshot row), and the days that stock lasts at the vendor's high and low bound.

    A purchasing view one level above the part: it shows which suppliers'
    ranges as a whole run short.  Parts are reduced to one forecast row each
    before the vendor grouping, so a vendor with most of the parts is
    combined on the map side.
    """
    inv = Inventory(spark, root)
    f = forecast_from_matrix(build_matrix(inv.parts, distinct_movements(inv.issues, inv.adjustments), cfg),
                             inv.on_hand, cfg, extra=("vendor_id",))
    per_vendor = f.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("parts"), F.count("quantity").alias("with_stock"),
        F.sum("quantity").alias("quantity"),
        *[F.round(F.sum(F.when(F.col("quantity").isNotNull(), F.col(c))), 2).alias(c) for c in ("up_annual", "low_annual")])
    return per_vendor.select(
        "vendor_id", "parts", "with_stock", "quantity", "up_annual", "low_annual",
        days_of_cover_col("quantity", "up_annual", cfg.days_per_year).alias("up_days_remaining"),
        days_of_cover_col("quantity", "low_annual", cfg.days_per_year).alias("low_days_remaining"))


def dead_stock(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible parts with stock on hand but no demand in any year of the
    window, with the date of their last movement at any time."""
    inv = Inventory(spark, root)
    movements = distinct_movements(inv.issues, inv.adjustments)
    idle = build_matrix(inv.parts, movements, cfg).where(~F.col("active")).select("part_id")
    stock = inv.on_hand.where(F.col("on_hand_qty") > 0).select(
        "part_id", "on_hand_qty", available_quantity_col().alias("quantity"))
    last = (records(inv.issues).unionByName(records(inv.adjustments))
            .groupBy("part_id").agg(F.max("txn_date").alias("last_movement")))
    return (idle.join(stock, "part_id", "inner").join(last, "part_id", "left")
            .select("part_id", "on_hand_qty", "quantity", "last_movement"))


def receipt_demand_balance(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Receipts over the window against demand over the window, per active part."""
    inv = Inventory(spark, root)
    sales = sale_columns(cfg)
    active = build_matrix(inv.parts, distinct_movements(inv.issues, inv.adjustments), cfg).where("active")
    demand = active.select("part_id", sum((F.col(c) for c in sales[1:]), F.col(sales[0])).alias("demand_5y"))
    received = (inv.receipts.where(year_window("txn_date", cfg.first_year, cfg.n_years))
                .groupBy("part_id").agg(F.sum("original_qty").alias("received_5y")))
    out = demand.join(received, "part_id", "left").withColumn(
        "received_5y", F.coalesce("received_5y", F.lit(0).cast("bigint")))
    return out.select("part_id", "demand_5y", "received_5y",
                      (F.col("received_5y") - F.col("demand_5y")).alias("balance"),
                      F.try_divide(F.col("received_5y").cast("double"),
                                   F.col("demand_5y").cast("double")).alias("cover_ratio"))


# --- equivalent SQL -----------------------------------------------------------
# Standard SQL (DuckDB dialect) over the stored tables registered as views
# under their own names.  Written in a different shape from the Spark plans - one
# left join per year - so that tests compare two independent formulations.

# Test and internal part prefixes, excluded in any case.
EXCLUDED_PREFIX_SQL = ("(lower(p.part_id) LIKE 'tst%' OR lower(p.part_id) LIKE 'lbl%' OR "
                       "lower(p.part_id) LIKE 'lrs%' OR lower(p.part_id) LIKE 'brp%' OR "
                       "lower(p.part_id) LIKE 'cyl%' OR lower(p.part_id) LIKE 'iss%')")

RECORD_LIST_SQL = ("part_id, txn_type, status, closes, txn_date, original_qty, remaining_qty, actual_cost, "
                   "inventory_cost, unit_price, cumulative_cost, comment")

DISTINCT_MOVEMENTS_SQL = (f"SELECT {RECORD_LIST_SQL} FROM ic_issues UNION "
                          f"SELECT {RECORD_LIST_SQL} FROM ic_adjustments")


def trend_ctes_sql(source: str, years: range, t_trend: float, t_mean: float, prefix: str = "") -> str:
    """CTEs <prefix>moments .. <prefix>bounds: the trend, its bounds and the
    fit statistics of the ``sale_<year>`` columns of the CTE ``source``."""
    n = len(years)
    sx = n * (n + 1) // 2
    a = n * (n * (n + 1) * (2 * n + 1) // 6) - sx * sx
    h = [f"CAST(sale_{y} AS HUGEINT)" for y in years]
    sy = " + ".join(h)
    sxy = " + ".join(f"{k} * {v}" for k, v in enumerate(h, start=1))
    sy2 = " + ".join(f"{v} * {v}" for v in h)
    p = prefix
    return f"""
{p}moments AS (SELECT *, {sy} AS sy, {sxy} AS sxy, {sy2} AS sy2 FROM {source}),
{p}fit AS (SELECT *, {n} * sxy - {sx} * sy AS b, {n} * sy2 - sy * sy AS c FROM {p}moments),
{p}stats AS (
  SELECT *, CAST(b AS DOUBLE) / {a} AS slope,
         greatest(0.0, CAST({a} * c - b * b AS DOUBLE) / {n * a}) AS sse,
         CAST(c AS DOUBLE) / {n} AS sst
  FROM {p}fit),
{p}stats2 AS (
  SELECT *, (CAST(sy AS DOUBLE) - slope * {sx}) / {n} AS intercept, sqrt(sse / {(n - 2) * a / n}) AS se,
         CASE WHEN c = 0 THEN NULL
              ELSE CAST((20000 * b * b + {a} * c) // ({2 * a} * c) AS DOUBLE) / 10000 END AS r2,
         round(CAST(sy AS DOUBLE) / {n}, 2) AS avg_annual_sale
  FROM {p}stats),
{p}bounds AS (
  SELECT *, round(se, 2) AS std_error,
         round({n + 1} * (slope + {t_trend} * se) + intercept, 2) AS up_annual,
         round({n + 1} * (slope - {t_trend} * se) + intercept, 2) AS low_annual,
         round(avg_annual_sale + {t_mean} * se, 2) AS up_avg,
         round(avg_annual_sale - {t_mean} * se, 2) AS low_avg
  FROM {p}stats2)"""


def forecast_ctes_sql(source_sql: str, first_year: int = 2017, n: int = 5, t_trend: float = 0.978,
                      t_mean: float = 1.638) -> str:
    """CTEs yearly .. covered of the forecast over ``source_sql`` for the
    years first_year .. first_year+n-1."""
    years = range(first_year, first_year + n)
    sales = ", ".join(f"CAST(coalesce(d{y}.q, 0) AS BIGINT) AS sale_{y}" for y in years)
    joins = "\n".join(f"  LEFT JOIN yearly d{y} ON d{y}.part_id = p.part_id AND d{y}.y = {y}" for y in years)
    nonzero = " OR ".join(f"sale_{y} <> 0" for y in years)
    return f"""
yearly AS (
  SELECT part_id, year(txn_date) AS y, sum(original_qty) AS q
  FROM ({source_sql}) s
  WHERE txn_date BETWEEN DATE '{first_year}-01-01' AND DATE '{first_year + n - 1}-12-31'
  GROUP BY part_id, year(txn_date)),
matrix AS (
  SELECT p.part_id, p.description, p.vendor_id, p.vendor_name, {sales}
  FROM ic_parts p
{joins}
  WHERE NOT {EXCLUDED_PREFIX_SQL}),
active AS (SELECT * FROM matrix WHERE {nonzero}),{trend_ctes_sql("active", years, t_trend, t_mean)},
stocked AS (
  SELECT b.*, o.on_hand_qty + o.on_order_qty - o.committed_qty AS quantity
  FROM bounds b LEFT JOIN ic_on_hand o ON o.part_id = b.part_id),
covered AS (
  SELECT *,
         CASE WHEN up_annual = 0 THEN NULL ELSE round(quantity / (up_annual / 365), 0) END AS up_days_remaining,
         CASE WHEN low_annual = 0 THEN NULL ELSE round(quantity / (low_annual / 365), 0) END AS low_days_remaining
  FROM stocked)"""


FORECAST_SELECT_SQL = ("part_id, description, quantity, up_days_remaining, low_days_remaining, avg_annual_sale, "
                       "up_annual, low_annual, up_avg, low_avg, sale_2017, sale_2018, sale_2019, sale_2020, "
                       "sale_2021, slope, intercept, r2, std_error")

STOCK_MOVEMENTS_SQL = DISTINCT_MOVEMENTS_SQL

ANNUAL_DEMAND_SQL = f"""
SELECT part_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(sum(original_qty) AS BIGINT) AS demand,
       count(*) AS movements
FROM ({DISTINCT_MOVEMENTS_SQL}) m
WHERE txn_date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31'
GROUP BY part_id, year(txn_date)"""

ANNUAL_DEMAND_ISSUES_SQL = """
SELECT part_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(sum(original_qty) AS BIGINT) AS demand,
       count(*) AS movements
FROM ic_issues
WHERE txn_date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31'
GROUP BY part_id, year(txn_date)"""

DEMAND_MATRIX_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)}
SELECT part_id, sale_2017, sale_2018, sale_2019, sale_2020, sale_2021,
       (sale_2017 <> 0 OR sale_2018 <> 0 OR sale_2019 <> 0 OR sale_2020 <> 0 OR sale_2021 <> 0) AS active
FROM matrix"""

PART_FILTER_AUDIT_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)}
SELECT p.part_id,
       CASE WHEN {EXCLUDED_PREFIX_SQL} THEN 'excluded_prefix'
            WHEN a.part_id IS NULL THEN 'inactive' ELSE 'kept' END AS status
FROM ic_parts p LEFT JOIN active a ON a.part_id = p.part_id"""

TREND_FIT_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)}
SELECT part_id, sale_2017, sale_2018, sale_2019, sale_2020, sale_2021, slope, intercept, sse, sst, r2, std_error
FROM bounds"""

DEMAND_BOUNDS_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)}
SELECT part_id, avg_annual_sale, up_annual, low_annual, up_avg, low_avg FROM bounds"""

DAYS_OF_COVER_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)}
SELECT part_id, quantity, up_annual, low_annual, up_days_remaining, low_days_remaining FROM covered"""

STOCK_FORECAST_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)}
SELECT {FORECAST_SELECT_SQL} FROM covered"""

STOCK_FORECAST_ISSUES_ONLY_SQL = f"""WITH {forecast_ctes_sql("SELECT * FROM ic_issues")}
SELECT {FORECAST_SELECT_SQL} FROM covered"""

AVAILABLE_QUANTITY_SQL = """
SELECT o.part_id, o.on_hand_qty + o.on_order_qty - o.committed_qty AS quantity,
       EXISTS (SELECT 1 FROM ic_parts p WHERE p.part_id = o.part_id) AS in_master
FROM ic_on_hand o"""

STOCKOUT_RISK_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)}
SELECT part_id, quantity, up_annual, up_days_remaining, low_days_remaining FROM covered
WHERE (up_days_remaining IS NOT NULL AND up_days_remaining BETWEEN 0 AND 60)
   OR (quantity <= 0 AND up_annual > 0)"""

TOP_DEMAND_PARTS_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)}
SELECT CAST(row_number() OVER (ORDER BY total DESC, part_id) AS INTEGER) AS rank, part_id, total, quantity,
       low_days_remaining
FROM (SELECT *, sale_2017 + sale_2018 + sale_2019 + sale_2020 + sale_2021 AS total FROM covered) t
QUALIFY rank <= 100"""

RECEIPT_DEMAND_BALANCE_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)},
rc AS (SELECT part_id, sum(original_qty) AS r FROM ic_receipts
       WHERE txn_date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31' GROUP BY part_id)
SELECT a.part_id, a.sale_2017 + a.sale_2018 + a.sale_2019 + a.sale_2020 + a.sale_2021 AS demand_5y,
       CAST(coalesce(rc.r, 0) AS BIGINT) AS received_5y,
       CAST(coalesce(rc.r, 0) AS BIGINT) - (a.sale_2017 + a.sale_2018 + a.sale_2019 + a.sale_2020 + a.sale_2021)
         AS balance,
       CAST(coalesce(rc.r, 0) AS DOUBLE)
         / nullif(a.sale_2017 + a.sale_2018 + a.sale_2019 + a.sale_2020 + a.sale_2021, 0) AS cover_ratio
FROM active a LEFT JOIN rc ON rc.part_id = a.part_id"""

DEAD_STOCK_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)},
last_move AS (SELECT part_id, max(txn_date) AS last_movement FROM ({DISTINCT_MOVEMENTS_SQL}) m GROUP BY part_id)
SELECT m.part_id, o.on_hand_qty, o.on_hand_qty + o.on_order_qty - o.committed_qty AS quantity, l.last_movement
FROM matrix m JOIN ic_on_hand o ON o.part_id = m.part_id
LEFT JOIN last_move l ON l.part_id = m.part_id
WHERE NOT (m.sale_2017 <> 0 OR m.sale_2018 <> 0 OR m.sale_2019 <> 0 OR m.sale_2020 <> 0 OR m.sale_2021 <> 0)
  AND o.on_hand_qty > 0"""

DEMAND_DEFINITION_DIFF_SQL = f"""
WITH u AS (SELECT part_id, year(txn_date) AS y, sum(original_qty) AS q FROM ({DISTINCT_MOVEMENTS_SQL}) m
           WHERE txn_date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31' GROUP BY 1, 2),
i AS (SELECT part_id, year(txn_date) AS y, sum(original_qty) AS q FROM ic_issues
      WHERE txn_date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31' GROUP BY 1, 2),
k AS (SELECT part_id, y FROM u UNION SELECT part_id, y FROM i)
SELECT k.part_id, CAST(k.y AS INTEGER) AS year, CAST(coalesce(u.q, 0) AS BIGINT) AS union_qty,
       CAST(coalesce(i.q, 0) AS BIGINT) AS issues_qty,
       CAST(coalesce(u.q, 0) - coalesce(i.q, 0) AS BIGINT) AS diff
FROM k JOIN ic_parts p ON p.part_id = k.part_id
LEFT JOIN u ON u.part_id = k.part_id AND u.y = k.y
LEFT JOIN i ON i.part_id = k.part_id AND i.y = k.y
WHERE NOT {EXCLUDED_PREFIX_SQL} AND (coalesce(u.q, 0) <> 0 OR coalesce(i.q, 0) <> 0)"""

VENDOR_STOCK_COVER_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)},
v AS (SELECT vendor_id, count(*) AS parts, count(quantity) AS with_stock, CAST(sum(quantity) AS BIGINT) AS quantity,
             round(sum(up_annual) FILTER (quantity IS NOT NULL), 2) AS up_annual,
             round(sum(low_annual) FILTER (quantity IS NOT NULL), 2) AS low_annual
      FROM covered GROUP BY vendor_id)
SELECT *, CASE WHEN up_annual = 0 THEN NULL ELSE round(quantity / (up_annual / 365), 0) END AS up_days_remaining,
       CASE WHEN low_annual = 0 THEN NULL ELSE round(quantity / (low_annual / 365), 0) END AS low_days_remaining
FROM v"""

FORECAST_WINDOW_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL, 2018, 4, 1.061, 1.886)}
SELECT part_id, slope, intercept, r2, avg_annual_sale AS mean_annual, up_annual AS up_next,
       low_annual AS low_next, up_avg AS up_mean, low_avg AS low_mean
FROM bounds"""

FORECAST_BACKTEST_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL, 2017, 4, 1.061, 1.886)},
act AS (SELECT part_id, sum(original_qty) AS q FROM ({DISTINCT_MOVEMENTS_SQL}) m
        WHERE txn_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' GROUP BY part_id),
checked AS (
  SELECT b.part_id, b.up_annual AS up_next, b.low_annual AS low_next,
         CAST(coalesce(a.q, 0) AS BIGINT) AS actual_2021
  FROM bounds b LEFT JOIN act a ON a.part_id = b.part_id)
SELECT part_id, up_next, low_next, actual_2021,
       (low_next <= actual_2021 AND actual_2021 <= up_next) AS inside,
       CASE WHEN low_next <= actual_2021 AND actual_2021 <= up_next THEN 0.0
            WHEN actual_2021 < low_next THEN actual_2021 - low_next
            ELSE actual_2021 - up_next END AS miss
FROM checked"""

VENDOR_DEMAND_TREND_SQL = f"""WITH {forecast_ctes_sql(DISTINCT_MOVEMENTS_SQL)},
per_vendor AS (
  SELECT vendor_id, count(*) AS parts,
         {", ".join(f"CAST(sum(sale_{y}) AS BIGINT) AS sale_{y}" for y in range(2017, 2022))}
  FROM active GROUP BY vendor_id),{trend_ctes_sql("per_vendor", range(2017, 2022), 0.978, 1.638, "v_")}
SELECT vendor_id, parts, sale_2017, sale_2018, sale_2019, sale_2020, sale_2021, slope, intercept, r2, std_error,
       up_annual, low_annual
FROM v_bounds"""
