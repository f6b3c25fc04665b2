"""stockcast: inventory analytics and demand forecasting on Spark.

The library loads stock ledgers and on-hand snapshots from accounting exports,
totals each part's demand and receipts per year, fits a least-squares trend to
every part in parallel, and turns the resulting demand bounds into days of
stock cover and per-vendor purchasing reports.

Every public function takes and returns Spark DataFrames (or a SparkSession and
a folder of Parquet tables) so that the whole computation stays a lazy plan
that Catalyst can optimise.
"""

from stockcast.config import ForecastConfig, DEFAULT_CONFIG

__all__ = ["ForecastConfig", "DEFAULT_CONFIG"]
