"""Demand and receipt totals per part and year.

Two demand definitions exist.  The forecast takes the *distinct* union of
issues and adjustments, so a record stored twice, or copied from the issue
ledger into the adjustment ledger, counts once.  The purchasing report takes
every issue row as stored.  Both are built here from the same pieces:

* ``stock_movements`` - the distinct union over the twelve record columns,
* ``annual_totals``   - one row per part and year (long form),
* ``yearly_columns``  - one column per year (wide form) by conditional
  aggregation, so the ledger is scanned and shuffled once for all years
  instead of once per year,
* ``demand_matrix``   - the wide form joined to the eligible master parts and
  zero-filled, with the ``active`` flag (some year non-zero).

A year without movement counts as zero, so every trend has the same number
of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import ForecastConfig
from stockcast.functions.columns import eligible_part, year_window
from stockcast.sources.schemas import RECORD_COLUMNS


def records(ledger: DataFrame) -> DataFrame:
    """The twelve record columns of a ledger, without load bookkeeping."""
    return ledger.select(*RECORD_COLUMNS)


def stock_movements(issues: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Distinct union of issue and adjustment records.

    Rows are compared on all twelve record columns (NULL equals NULL); the
    load number and the source ledger are ignored.  The distinct hashes on
    all twelve columns, so a part holding a large share of the rows is still
    spread over many tasks, and map-side partial aggregation removes local
    repeats before the shuffle.
    """
    return records(issues).unionByName(records(adjustments)).distinct()


def in_years(df: DataFrame, cfg: ForecastConfig, date_col: str = "txn_date") -> DataFrame:
    return df.where(year_window(date_col, cfg.first_year, cfg.n_years))


def annual_totals(movements: DataFrame, cfg: ForecastConfig, qty_name: str = "demand",
                  count_name: str = "movements") -> DataFrame:
    """Signed quantity and number of rows per exact part_id and calendar year
    inside the forecast window.  A part-year with rows appears even when its
    quantities cancel to 0."""
    return (in_years(movements, cfg)
            .groupBy("part_id", F.year("txn_date").cast("int").alias("year"))
            .agg(F.sum("original_qty").alias(qty_name), F.count(F.lit(1)).alias(count_name)))


def yearly_columns(movements: DataFrame, cfg: ForecastConfig, prefix: str,
                   count_prefix: str | None = None) -> DataFrame:
    """Wide yearly totals per part_id: ``<prefix><year>`` sums of
    original_qty and, with ``count_prefix``, ``<count_prefix><year>`` row
    counts.  Years without rows are NULL here; ``zero_fill`` turns them to 0
    after the join to the master."""
    year = F.year("txn_date")
    aggs = [F.sum(F.when(year == y, F.col("original_qty"))).alias(f"{prefix}{y}") for y in cfg.years]
    if count_prefix:
        aggs += [F.count_if(year == y).alias(f"{count_prefix}{y}") for y in cfg.years]
    return in_years(movements, cfg).groupBy("part_id").agg(*aggs)


def zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in cols})


def any_nonzero(cols: list[str]) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c) != 0)
    return cond


def sale_columns(cfg: ForecastConfig, prefix: str = "sale_") -> list[str]:
    return [f"{prefix}{y}" for y in cfg.years]


def eligible_parts(parts: DataFrame, cfg: ForecastConfig) -> DataFrame:
    return parts.where(eligible_part("part_id", cfg))


def demand_matrix(parts: DataFrame, movements: DataFrame, cfg: ForecastConfig,
                  prefix: str = "sale_") -> DataFrame:
    """Zero-filled yearly demand for every eligible master part, with
    ``active`` = some year non-zero.

    Movements are restricted to eligible ids before they are totalled (only
    those can survive the join), and totalled before the join, so the join
    sees one row per part.  Movements whose id matches no master part
    exactly - other case, trailing blank - drop out at the join.
    """
    totals = yearly_columns(movements.where(eligible_part("part_id", cfg)), cfg, prefix)
    return matrix_from_totals(parts, totals, cfg, prefix)


def matrix_from_totals(parts: DataFrame, totals: DataFrame, cfg: ForecastConfig,
                       prefix: str = "sale_", extra: tuple[str, ...] = ()) -> DataFrame:
    """``demand_matrix`` from yearly totals already in wide form (one row per
    part_id with ``<prefix><year>`` columns), carrying the ``extra`` columns
    of the totals along."""
    cols = sale_columns(cfg, prefix)
    matrix = eligible_parts(parts, cfg).join(totals.select("part_id", *cols, *extra), "part_id", "left")
    matrix = zero_fill(matrix, cols)
    return matrix.withColumn("active", any_nonzero(cols))
