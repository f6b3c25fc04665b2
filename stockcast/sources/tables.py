"""Access to the stored inventory tables.

The tables live as Parquet under one folder, one dataset per table:

======================  =========================================================
``ic_parts``            part master, one row per part
``ic_issues``           issue ledger (stock leaving for a sale or service)
``ic_receipts``         receipt ledger (stock arriving from a vendor)
``ic_adjustments``      adjustment ledger (counts, damage, copies of issues)
``ic_on_hand``          on-hand snapshot, one row per part
``oe_invoices``         sales invoice headers
``ledger_exports``      text lines of the newest ledger exports
``on_hand_export``      text lines of the newest snapshot export
``ic_reorder_terms``    lead time and pack size, one row per part
``ic_purchase_orders``  purchase-order lines
======================  =========================================================

Reads are lazy: filters and column selections of later steps reach the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockcast.functions.columns import year_window
from stockcast.sources.schemas import TABLE_SCHEMAS

LEDGER_TABLES = {"issues": "ic_issues", "receipts": "ic_receipts", "adjustments": "ic_adjustments"}
LEDGERS = tuple(LEDGER_TABLES)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``name`` from the folder ``root``, with its
    known layout when it is one of the inventory tables."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Read a table of a live database.  With ``partition_column`` and its
    bounds the read is split into ``partitions`` parallel range queries."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


@dataclass
class Inventory:
    """The inventory tables of one folder, read on first use."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @cached_property
    def parts(self) -> DataFrame:
        return self.table("ic_parts")

    @cached_property
    def issues(self) -> DataFrame:
        return self.table("ic_issues")

    @cached_property
    def receipts(self) -> DataFrame:
        return self.table("ic_receipts")

    @cached_property
    def adjustments(self) -> DataFrame:
        return self.table("ic_adjustments")

    @cached_property
    def on_hand(self) -> DataFrame:
        return self.table("ic_on_hand")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("oe_invoices")

    @cached_property
    def ledger_exports(self) -> DataFrame:
        return self.table("ledger_exports")

    @cached_property
    def on_hand_export(self) -> DataFrame:
        return self.table("on_hand_export")

    def ledger(self, name: str, years: list[int] | None = None) -> DataFrame:
        """One of the three stock ledgers by short name (issues, receipts,
        adjustments), or its rows dated in some consecutive calendar years."""
        rows = self.table(LEDGER_TABLES[name])
        return rows.where(year_window("txn_date", years[0], len(years))) if years else rows


def register_views(inv: Inventory, names: list[str] | None = None) -> None:
    """Register the stored tables as temporary views under their own names."""
    for name in names or ["ic_parts", "ic_issues", "ic_receipts", "ic_adjustments",
                          "ic_on_hand", "oe_invoices", "ledger_exports", "on_hand_export"]:
        inv.table(name).createOrReplaceTempView(name)
