"""What the issued stock says about the parts: which deserve close control, and
which are used together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.operators.demand import in_years
from stockcast.operators.service import INVOICE_NUMBER_SQL, with_invoice_number
from stockcast.plans.forecast import forecast_ctes_sql, stock_forecast_issues_only
from stockcast.session import work_dir
from stockcast.sources.tables import Inventory


def abc_classes(spark: SparkSession, root: str, a: float = 0.80, b: float = 0.95,
                cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active parts ranked by the cost of what was issued.  Parts that make up
    the first share ``a`` of all cost are class A, up to share ``b`` class B,
    the rest and parts without cost class C.

    Costs are added as whole cents.  The parts are written in ranges of rank
    order; each range is ranked on its own and moved on by the totals of the
    ranges before it, so no task holds all parts.
    """
    cents = F.round(F.col("inventory_cost") * 100).cast("bigint")
    spent = (in_years(Inventory(spark, root).issues, cfg)
             .groupBy("part_id").agg(F.sum(F.when(F.col("original_qty") < 0, -F.abs(cents)).otherwise(cents)).alias("cents")))
    parts = (stock_forecast_issues_only(spark, root, cfg).select("part_id").join(spent, "part_id", "left")
             .select("part_id", F.coalesce("cents", F.lit(0).cast("bigint")).alias("cents")))
    folder = f"{work_dir(spark, 'parts-by-cost')}/ranges"
    parts.repartitionByRange(F.desc("cents"), F.asc("part_id")).withColumn("slice", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.schema("part_id string, cents bigint, slice int").parquet(folder).withColumn("gain", F.greatest("cents", F.lit(0)))

    # One row per written range: few, whatever the number of parts.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("slice").agg(F.count(F.lit(1)).alias("n"), F.sum("gain").alias("g"))
    starts = sizes.select("slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"),
                          F.coalesce(F.sum("g").over(before), F.lit(0)).alias("gain_before"),
                          F.sum("g").over(Window.partitionBy()).alias("total"))
    order = Window.partitionBy("slice").orderBy(F.desc("cents"), "part_id")
    ranked = ranged.join(F.broadcast(starts), "slice").withColumns({
        "rank": F.col("ranks_before") + F.row_number().over(order),
        "reached": F.col("gain_before") + F.sum("gain").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    total = F.when(F.col("total") > 0, F.col("total"))
    share_before = (F.col("reached") - F.col("gain")) / total
    return ranked.select(
        "part_id", F.col("rank").cast("bigint").alias("rank"), (F.col("cents") / 100).alias("usage_value"),
        (F.col("reached") / total).alias("cum_share"),
        F.when(F.col("cents") <= 0, "C").when(share_before < a, "A").when(share_before < b, "B").otherwise("C").alias("class"))


def parts_issued_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of parts whose issues cite the same invoice number: on how many
    numbers both appear, and on how many each does.

    Repeated issues of a part on one invoice count once, so a busy part adds
    one row per invoice to the join.  The pairs are counted before they are
    shuffled.
    """
    cited = (with_invoice_number(Inventory(spark, root).issues.select("part_id", "comment"))
             .where("invoice_no <> 0 AND part_id IS NOT NULL").select("invoice_no", "part_id").distinct())
    first, second = (cited.select("invoice_no", F.col("part_id").alias(name)) for name in ("part_a", "part_b"))
    pairs = first.join(second, "invoice_no").where("part_a < part_b").groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("invoices"))
    alone = cited.groupBy("part_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("part_id").alias(f"part_{side}"), F.col("n").alias(f"invoices_{side}")), f"part_{side}")
    return pairs.select("part_a", "part_b", "invoices", "invoices_a", "invoices_b")


# --- equivalent SQL -----------------------------------------------------------
ABC_CLASSES_SQL = f"""WITH {forecast_ctes_sql("SELECT * FROM ic_issues")},
spent AS (
  SELECT part_id, sum(CAST(round(inventory_cost * 100) AS BIGINT) * CASE WHEN original_qty < 0 THEN -1 ELSE 1 END) AS c
  FROM ic_issues WHERE year(txn_date) BETWEEN 2017 AND 2021 GROUP BY part_id),
costed AS (SELECT part_id, CAST(coalesce(c, 0) AS BIGINT) AS c FROM active LEFT JOIN spent USING (part_id)),
ranked AS (
  SELECT part_id, c, row_number() OVER w AS rank, CAST(sum(greatest(c, 0)) OVER w AS DOUBLE) AS reached,
         CAST(sum(greatest(c, 0)) OVER w - greatest(c, 0) AS DOUBLE) AS before,
         nullif(CAST(sum(greatest(c, 0)) OVER () AS DOUBLE), 0) AS total
  FROM costed WINDOW w AS (ORDER BY c DESC, part_id ROWS UNBOUNDED PRECEDING))
SELECT part_id, rank, c / 100 AS usage_value, reached / total AS cum_share,
       CASE WHEN c <= 0 THEN 'C' WHEN before / total < CAST(0.80 AS DOUBLE) THEN 'A'
            WHEN before / total < CAST(0.95 AS DOUBLE) THEN 'B' ELSE 'C' END AS class
FROM ranked"""

PARTS_ISSUED_TOGETHER_SQL = f"""
WITH cited AS (SELECT DISTINCT invoice_no, part_id FROM (SELECT part_id, {INVOICE_NUMBER_SQL} AS invoice_no FROM ic_issues) i
               WHERE invoice_no <> 0),
alone AS (SELECT part_id, count(*) AS n FROM cited GROUP BY part_id)
SELECT p.part_a, p.part_b, p.invoices, a.n AS invoices_a, b.n AS invoices_b
FROM (SELECT x.part_id AS part_a, y.part_id AS part_b, count(*) AS invoices
      FROM cited x JOIN cited y ON x.invoice_no = y.invoice_no AND x.part_id < y.part_id GROUP BY ALL) p
JOIN alone a ON a.part_id = p.part_a JOIN alone b ON b.part_id = p.part_b"""
