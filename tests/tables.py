"""Small hand-made inventory tables written as Parquet for a test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from stockcast.sources.schemas import LEDGER_SCHEMA, SNAPSHOT_SCHEMA

PARTS_SCHEMA = "part_id string, description string, vendor_id string, vendor_name string"
INVOICES_SCHEMA = ("customer_id string, customer_name string, invoice_no bigint, invoice_date date, "
                   "invoice_total double")
LEDGER_EXPORTS_SCHEMA = ("file_name string, line_no bigint, id string, type string, status string, closes string, "
                         "transaction_date string, original_qty string, remaining_qty string, actual_cost string, "
                         "inventory_cost string, unit_price string, cumulative_cost string, comment string")
ON_HAND_EXPORT_SCHEMA = "file_name string, line_no bigint, id string, " + ", ".join(
    f"{f.name} string" for f in SNAPSHOT_SCHEMA.fields[1:])


def move(part, day, qty, comment="Invoice # 100", entry_no=1, cost=1.0, remaining=0, txn_type=2):
    """A ledger row; ``day`` is a date or an ISO string."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (part, txn_type, 1, 0, d, qty, remaining, cost, cost, 1.0, cost * qty, comment, entry_no)


def stock(part, on_hand, on_order=0, committed=0):
    return (part, on_hand, on_order, committed, 0, 0, 0, 0.0, 0.0, 0, 0, 0, 0.0, 0.0, 0, 0, 0, 0.0, 0.0)


def write_tables(spark: SparkSession, folder: str, parts=(), issues=(), receipts=(), adjustments=(),
                 on_hand=(), invoices=(), ledger_exports=(), on_hand_export=()) -> str:
    os.makedirs(folder, exist_ok=True)
    tables = {
        "ic_parts": (parts, PARTS_SCHEMA),
        "ic_issues": (issues, LEDGER_SCHEMA),
        "ic_receipts": (receipts, LEDGER_SCHEMA),
        "ic_adjustments": (adjustments, LEDGER_SCHEMA),
        "ic_on_hand": (on_hand, SNAPSHOT_SCHEMA),
        "oe_invoices": (invoices, INVOICES_SCHEMA),
        "ledger_exports": (ledger_exports, LEDGER_EXPORTS_SCHEMA),
        "on_hand_export": (on_hand_export, ON_HAND_EXPORT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
