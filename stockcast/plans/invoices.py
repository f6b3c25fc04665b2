"""How issue comments resolve to sales invoices, and who the issues serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators.service import (INVOICE_NUMBER_SQL, invoice_holders, issue_invoice_match as match_issues,
                                         join_by_number, with_invoice_number)
from stockcast.sources.tables import Inventory


def invoice_number_parse(spark: SparkSession, root: str) -> DataFrame:
    """The invoice number each distinct issue comment cites (NULL comment is
    one row of its own)."""
    issues = Inventory(spark, root).issues
    return with_invoice_number(issues.select("comment").distinct()).select("comment", "invoice_no")


def issue_invoice_match(spark: SparkSession, root: str) -> DataFrame:
    """Each stored issue with the customer of each invoice row holding its
    cited number; issues with an unknown or NULL number appear once."""
    inv = Inventory(spark, root)
    return match_issues(inv.issues, inv.invoices)


def invoice_parse_summary(spark: SparkSession, root: str) -> DataFrame:
    """Issue rows and quantity per outcome of reading the comment:
    null_comment, negative, zero, found or unknown."""
    inv = Inventory(spark, root)
    known = invoice_holders(inv.invoices).select("invoice_no", F.lit(True).alias("found"))
    parsed = with_invoice_number(inv.issues.select("comment", "original_qty"))
    outcome = (F.when(F.col("comment").isNull(), F.lit("null_comment"))
               .when(F.col("invoice_no").isNull(), F.lit("negative"))
               .when(F.col("invoice_no") == 0, F.lit("zero"))
               .when(F.col("found"), F.lit("found"))
               .otherwise(F.lit("unknown")))
    return (join_by_number(parsed, known).select(outcome.alias("outcome"), "original_qty")
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"), F.sum("original_qty").alias("qty")))


def unmatched_issue_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Per part, issue rows citing a non-zero invoice number that no invoice
    carries: how many, their quantity and the distinct numbers."""
    inv = Inventory(spark, root)
    numbers = inv.invoices.select("invoice_no").where(F.col("invoice_no").isNotNull()).distinct()
    cited = (with_invoice_number(inv.issues.select("part_id", "comment", "original_qty"))
             .where(F.col("invoice_no").isNotNull() & (F.col("invoice_no") != 0)))
    return (cited.join(numbers, "invoice_no", "left_anti").groupBy("part_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("original_qty").alias("qty"),
        F.array_sort(F.collect_set("invoice_no")).alias("numbers")))


def duplicate_invoice_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers held by two or more invoice rows, their customers and
    how many issue rows cite them."""
    inv = Inventory(spark, root)
    held = (inv.invoices.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("holders"),
        F.array_sort(F.collect_set("customer_id")).alias("customers"))
        .where(F.col("holders") >= 2))
    citing = (with_invoice_number(inv.issues.select("comment")).where(F.col("invoice_no").isNotNull())
              .groupBy("invoice_no").agg(F.count(F.lit(1)).alias("citing_issues")))
    return (held.join(citing, "invoice_no", "left")
            .select("invoice_no", "holders", "customers",
                    F.coalesce("citing_issues", F.lit(0).cast("bigint")).alias("citing_issues")))


def customer_issue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: issue lines and quantity its invoices account for, and
    how many distinct parts and invoice numbers that involves."""
    inv = Inventory(spark, root)
    matched = match_issues(inv.issues, inv.invoices).where(F.col("customer_id").isNotNull())
    # Two distinct counts copy their input, so it is summed up before.
    summed = matched.groupBy("customer_id", "part_id", "invoice_no").agg(F.count(F.lit(1)).alias("lines"), F.sum("original_qty").alias("qty"))
    return summed.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), F.sum("qty").alias("qty"),
        F.count_distinct("part_id").alias("parts"), F.count_distinct("invoice_no").alias("invoices"))


# --- equivalent SQL -----------------------------------------------------------
_CITED_SQL = f"SELECT *, {INVOICE_NUMBER_SQL} AS invoice_no FROM ic_issues"

INVOICE_NUMBER_PARSE_SQL = f"SELECT comment, {INVOICE_NUMBER_SQL} AS invoice_no FROM (SELECT DISTINCT comment FROM ic_issues) c"

ISSUE_INVOICE_MATCH_SQL = f"""
SELECT a.entry_no, a.part_id, a.txn_date, a.original_qty, a.invoice_no, b.customer_id, b.customer_name
FROM ({_CITED_SQL}) a LEFT JOIN oe_invoices b ON a.invoice_no = b.invoice_no"""

INVOICE_PARSE_SUMMARY_SQL = f"""
SELECT outcome, count(*) AS rows, CAST(sum(original_qty) AS BIGINT) AS qty FROM (
  SELECT CASE WHEN comment IS NULL THEN 'null_comment'
              WHEN invoice_no IS NULL THEN 'negative'
              WHEN invoice_no = 0 THEN 'zero'
              WHEN invoice_no IN (SELECT invoice_no FROM oe_invoices WHERE invoice_no IS NOT NULL) THEN 'found'
              ELSE 'unknown' END AS outcome, original_qty
  FROM ({_CITED_SQL}) a) t
GROUP BY outcome"""

UNMATCHED_ISSUE_INVOICES_SQL = f"""
SELECT part_id, count(*) AS lines, CAST(sum(original_qty) AS BIGINT) AS qty,
       list_sort(list(DISTINCT invoice_no)) AS numbers
FROM ({_CITED_SQL}) a
WHERE invoice_no IS NOT NULL AND invoice_no <> 0
  AND NOT EXISTS (SELECT 1 FROM oe_invoices b WHERE b.invoice_no = a.invoice_no)
GROUP BY part_id"""

DUPLICATE_INVOICE_NUMBERS_SQL = f"""
WITH h AS (
  SELECT invoice_no, count(*) AS holders,
         coalesce(list_sort(list(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL)), []) AS customers
  FROM oe_invoices WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) >= 2),
c AS (SELECT invoice_no, count(*) AS n FROM ({_CITED_SQL}) a WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT h.invoice_no, h.holders, h.customers, coalesce(c.n, 0) AS citing_issues
FROM h LEFT JOIN c ON c.invoice_no = h.invoice_no"""

CUSTOMER_ISSUE_SUMMARY_SQL = f"""
SELECT b.customer_id, count(*) AS lines, CAST(sum(a.original_qty) AS BIGINT) AS qty,
       count(DISTINCT a.part_id) AS parts, count(DISTINCT a.invoice_no) AS invoices
FROM ({_CITED_SQL}) a JOIN oe_invoices b ON a.invoice_no = b.invoice_no
WHERE b.customer_id IS NOT NULL
GROUP BY b.customer_id"""
