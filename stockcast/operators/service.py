"""Issues matched to the invoices their comments cite, and service sizes.

An issue comment such as ``Invoice # 104640`` cites a sales invoice.  The
number is parsed by ``invoice_number``; an invoice number held by several
invoice rows pairs the issue with each of them, and an issue whose number is
unknown (or NULL) is kept once with no customer.

``service_stats`` needs only the *multiplicity* of that pairing, so instead
of materialising the fan-out it joins each issue to the number of invoice
rows holding its number (one row per number, no fan-out) and weights the
issue by it.  The counts, sums and sums of squares are then exact whole
numbers, and the mean and the population variance are rounded exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.columns import EXACT, invoice_number, ratio_round


def with_invoice_number(issues: DataFrame) -> DataFrame:
    return issues.withColumn("invoice_no", invoice_number("comment"))


def invoice_holders(invoices: DataFrame) -> DataFrame:
    """Number of invoice rows per invoice number."""
    return (invoices.where(F.col("invoice_no").isNotNull())
            .groupBy("invoice_no").agg(F.count(F.lit(1)).alias("holders")))


#: Tasks that share the issues without a number.
SHARES = 64


def join_by_number(issues: DataFrame, per_number: DataFrame) -> DataFrame:
    """``issues`` left-joined to ``per_number`` by ``invoice_no``.

    All comments without a number cite number 0, and unreadable ones NULL, so
    these two would each bring a large share of a ledger together.  Their issues
    are dealt over ``SHARES`` keys of their own, below zero, where no other number
    lies, and what is held under number 0 is copied to its keys.
    """
    number, share = F.col("invoice_no"), F.pmod(F.xxhash64(*issues.columns), F.lit(SHARES))
    keyed = issues.withColumn("_key", F.when(number > 0, number).when(number == 0, -1 - share).otherwise(-1 - SHARES - share))
    keys = F.when(number == 0, F.sequence(F.lit(-1).cast("bigint"), F.lit(-SHARES).cast("bigint"))).otherwise(F.array(number))
    held = per_number.where(number >= 0).withColumn("_key", F.explode(keys)).drop("invoice_no")
    return keyed.join(held, "_key", "left").drop("_key")


def issue_invoice_match(issues: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per pairing of an issue with an invoice row holding the number
    its comment cites; unmatched issues appear once with NULL customer."""
    inv = invoices.select("invoice_no", "customer_id", "customer_name")
    cited = with_invoice_number(issues).select("entry_no", "part_id", "txn_date", "original_qty", "invoice_no")
    return (join_by_number(cited, inv)
            .select("entry_no", "part_id", "txn_date", "original_qty", "invoice_no",
                    "customer_id", "customer_name"))


def weighted_issues(issues: DataFrame, invoices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Issues with ``weight`` = number of invoice rows they pair with (1 when
    none), keeping the columns ``keep`` as well."""
    cited = with_invoice_number(issues).select("part_id", "original_qty", "invoice_no", *keep)
    return (join_by_number(cited, invoice_holders(invoices))
            .withColumn("weight", F.coalesce(F.col("holders"), F.lit(1)).cast("bigint")))


def service_moment_aggs() -> list:
    """Aggregates of weighted issues giving the service moments of a part:
    weighted row count and exact weighted sums of the quantity and its
    square, plus max and min.  All are sums, max and min, so partial
    aggregation on the map side keeps a busy part's rows from reaching a
    single task."""
    q = F.col("original_qty")
    w = F.col("weight")
    return [
        F.sum(w).alias("total_service"),
        F.sum(F.when(q.isNotNull(), w)).alias("n_qty"),
        F.sum(w.cast(EXACT) * q.cast(EXACT)).alias("s1"),
        F.sum(w.cast(EXACT) * q.cast(EXACT) * q.cast(EXACT)).alias("s2"),
        F.max(q).alias("max_service"),
        F.min(q).alias("min_service"),
    ]


def service_moments(weighted: DataFrame) -> DataFrame:
    """Per part: the service moments of ``service_moment_aggs``."""
    return weighted.groupBy("part_id").agg(*service_moment_aggs())


def service_stat_columns() -> dict:
    """avg_service_qty (4 places) and var_service (population variance, 2
    places) from the moment columns, rounded exactly."""
    n = F.col("n_qty").cast(EXACT)
    s1 = F.col("s1").cast(EXACT)
    s2 = F.col("s2").cast(EXACT)
    return {"avg_service_qty": ratio_round(s1, n, 4),
            "var_service": ratio_round(n * s2 - s1 * s1, n * n, 2)}


def finish_service_stats(moments: DataFrame) -> DataFrame:
    stats = service_stat_columns()
    return moments.select(
        "part_id", "total_service", stats["avg_service_qty"].alias("avg_service_qty"),
        stats["var_service"].alias("var_service"), "max_service", "min_service")


def service_stats(issues: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per part over every issue row and date: count, mean (4 places),
    population variance (2 places), max and min of the issue quantity, with
    issues repeated once per invoice row holding their cited number."""
    return finish_service_stats(service_moments(weighted_issues(issues, invoices)))


# --- equivalent SQL -----------------------------------------------------------
# The invoice number an issue comment cites, in standard SQL (DuckDB dialect).
INVOICE_NUMBER_SQL = (
    "CASE WHEN comment IS NULL THEN NULL "
    "WHEN regexp_matches(substr(comment, 11, 15), '^ *\\+?[0-9]') "
    "THEN CAST(regexp_extract(substr(comment, 11, 15), '^ *\\+?([0-9]+)', 1) AS BIGINT) "
    "WHEN regexp_matches(substr(comment, 11, 15), '^ *-[0-9]') THEN NULL ELSE 0 END")

# Service statistics stated directly, as a fan-out join: every issue joined
# to every invoice row holding its number, then plain aggregates; the mean and
# the variance are rounded half away from zero on exact whole-number moments.
SERVICE_STATS_CTE_SQL = f"""
svc_cited AS (SELECT part_id, original_qty, {INVOICE_NUMBER_SQL} AS invoice_no FROM ic_issues),
svc_fanned AS (SELECT c.part_id, c.original_qty FROM svc_cited c LEFT JOIN oe_invoices b ON c.invoice_no = b.invoice_no),
svc_moments AS (
  SELECT part_id, count(*) AS total_service, count(original_qty) AS n,
         sum(CAST(original_qty AS HUGEINT)) AS s1, sum(CAST(original_qty AS HUGEINT) * original_qty) AS s2,
         max(original_qty) AS max_service, min(original_qty) AS min_service
  FROM svc_fanned GROUP BY part_id),
svc AS (
  SELECT part_id, total_service,
         CASE WHEN n = 0 THEN NULL
              WHEN s1 < 0 THEN -CAST((20000 * (-s1) + n) // (2 * n) AS DOUBLE) / 10000
              ELSE CAST((20000 * s1 + n) // (2 * n) AS DOUBLE) / 10000 END AS avg_service_qty,
         CASE WHEN n = 0 THEN NULL
              ELSE CAST((200 * (n * s2 - s1 * s1) + n * n) // (2 * n * n) AS DOUBLE) / 100 END AS var_service,
         max_service, min_service
  FROM svc_moments)"""

SERVICE_STATS_SQL = f"WITH {SERVICE_STATS_CTE_SQL}\nSELECT * FROM svc"
