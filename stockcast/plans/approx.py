"""Approximate statistics for very large ledgers.

Each job is one scan with mergeable per-task summaries (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles, partial counts for the most
frequent parts), so a part holding a large share of the rows is summarised in
every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.operators.service import join_by_number, with_invoice_number
from stockcast.sources.tables import Inventory


def approx_customers_per_part(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct customers served per part, counting the
    customers of every invoice row holding the number an issue cites.

    Issues are joined to the distinct (invoice number, customer) pairs, which
    is enough for a distinct count and avoids repeating an issue once per
    invoice row of the same customer.
    """
    inv = Inventory(spark, root)
    pairs = (inv.invoices.where(F.col("invoice_no").isNotNull() & F.col("customer_id").isNotNull())
             .select("invoice_no", "customer_id").distinct())
    cited = with_invoice_number(inv.issues.select("part_id", "comment")).select("part_id", "invoice_no")
    return (join_by_number(cited, pairs).groupBy("part_id")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(12))), F.lit(0)).cast("bigint").alias("customers")))


def approx_issue_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per part: the exact number of issue rows and approximate median and
    90th percentile of the issue quantity (rank error at most n/accuracy)."""
    issues = Inventory(spark, root).issues
    q = F.percentile_approx("original_qty", [0.5, 0.9], accuracy)
    return (issues.groupBy("part_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("part_id", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_top_issued_parts(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k parts with the most issue lines.

    Per-part counts are combined on the map side, so the shuffle carries at
    most one row per part and task, and ``orderBy(...).limit(k)`` keeps only
    each task's k best before the final merge.  The counts are exact, which
    is within any error allowance.
    """
    issues = Inventory(spark, root).issues
    top = (issues.groupBy("part_id").agg(F.count(F.lit(1)).alias("est_lines"))
           .orderBy(F.col("est_lines").desc(), F.col("part_id").asc()).limit(k))
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("est_lines").desc(), F.col("part_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "part_id", "est_lines")
