"""Column layouts of the inventory tables and of the accounting exports.

Exports bind by position, never by header, so the field lists below are in
file order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns of a ledger record, in export order.  Two ledger rows are
# the same record when all twelve are equal; the load sequence number
# ``entry_no`` is not part of the record.
RECORD_COLUMNS = [
    "part_id", "txn_type", "status", "closes", "txn_date", "original_qty",
    "remaining_qty", "actual_cost", "inventory_cost", "unit_price",
    "cumulative_cost", "comment",
]

RECORD_TYPES = {
    "part_id": T.StringType(), "txn_type": T.IntegerType(), "status": T.IntegerType(),
    "closes": T.IntegerType(), "txn_date": T.DateType(), "original_qty": T.LongType(),
    "remaining_qty": T.LongType(), "actual_cost": T.DoubleType(),
    "inventory_cost": T.DoubleType(), "unit_price": T.DoubleType(),
    "cumulative_cost": T.DoubleType(), "comment": T.StringType(),
}

LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, RECORD_TYPES[c]) for c in RECORD_COLUMNS]
    + [T.StructField("entry_no", T.LongType())])

# Field names of a ledger export line, in file order (record columns by position).
LEDGER_EXPORT_FIELDS = [
    "id", "type", "status", "closes", "transaction_date", "original_qty",
    "remaining_qty", "actual_cost", "inventory_cost", "unit_price",
    "cumulative_cost", "comment",
]

# The nineteen columns of the on-hand snapshot, in export order.
SNAPSHOT_COLUMNS = [
    "part_id", "on_hand_qty", "on_order_qty", "committed_qty", "mtd_receipts",
    "mtd_issues", "mtd_adjust", "mtd_sales", "mtd_cost_of_goods", "ytd_receipts",
    "ytd_issues", "ytd_adjust", "ytd_sales", "ytd_cost_of_goods",
    "prior_ytd_receipts", "prior_ytd_issues", "prior_ytd_adjust",
    "prior_ytd_sales", "prior_ytd_cost_of_goods",
]

SNAPSHOT_MONEY = {
    "mtd_sales", "mtd_cost_of_goods", "ytd_sales", "ytd_cost_of_goods",
    "prior_ytd_sales", "prior_ytd_cost_of_goods",
}

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("part_id", T.StringType())]
    + [T.StructField(c, T.DoubleType() if c in SNAPSHOT_MONEY else T.LongType())
       for c in SNAPSHOT_COLUMNS[1:]])

# Field names of a snapshot export line, in file order.
SNAPSHOT_EXPORT_FIELDS = ["id"] + SNAPSHOT_COLUMNS[1:]

PARTS_COLUMNS = ["part_id", "description", "vendor_id", "vendor_name"]


def text_schema(fields: list[str]) -> T.StructType:
    """All-text schema for reading an export by position."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


PARTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PARTS_COLUMNS])

INVOICES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("customer_name", T.StringType()),
    T.StructField("invoice_no", T.LongType()), T.StructField("invoice_date", T.DateType()),
    T.StructField("invoice_total", T.DoubleType())])


def _export_table_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
                        + [T.StructField(f, T.StringType()) for f in fields])


# Layout of every stored table.  Reading with the layout skips schema
# inference and fails loudly if a file does not have it.
TABLE_SCHEMAS = {
    "ic_parts": PARTS_SCHEMA,
    "ic_issues": LEDGER_SCHEMA,
    "ic_receipts": LEDGER_SCHEMA,
    "ic_adjustments": LEDGER_SCHEMA,
    "ic_on_hand": SNAPSHOT_SCHEMA,
    "oe_invoices": INVOICES_SCHEMA,
    "ledger_exports": _export_table_schema(LEDGER_EXPORT_FIELDS),
    "on_hand_export": _export_table_schema(SNAPSHOT_EXPORT_FIELDS),
}
