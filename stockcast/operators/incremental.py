"""Incremental ledger loads from overlapping exports.

A ledger export lists the newest entries first and repeats entries already
loaded.  The *anchor* is the last row loaded into the stored ledger (largest
``entry_no``).  The first export line equal to it on part id, date, comment
and original quantity marks the overlap; the lines above it are new and are
appended oldest first (``load_order`` 1 = the bottom-most new line).

Anchors are one row per ledger, so they are broadcast; the ledger itself is
only aggregated (partial max per task), never collected.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

ANCHOR_FIELDS = ["part_id", "txn_date", "comment", "original_qty"]
ANCHOR_SCHEMA = StructType([
    StructField("ledger", StringType()), StructField("rows", LongType()), StructField("entry_no", LongType()),
    StructField("part_id", StringType()), StructField("txn_date", DateType()), StructField("comment", StringType()),
    StructField("original_qty", LongType())])


def _all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def in_memory(few: DataFrame) -> DataFrame:
    """A small table, a row per ledger or export, computed once."""
    return few.sparkSession.createDataFrame(few.collect(), few.schema)


def ledger_anchors(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Per ledger its row count and its last loaded row (NULL fields when the
    ledger is empty).

    The counts and the largest ``entry_no`` are read first (one column, one
    number per ledger to the driver); the rows themselves are then fetched with
    an equality filter on ``entry_no``, which Parquet row-group statistics prune,
    so the wide columns of the ledgers are not scanned.
    """
    top = {r["ledger"]: r for r in _all([
        rows.agg(F.lit(name).alias("ledger"), F.count(F.lit(1)).alias("rows"), F.max("entry_no").alias("entry_no"))
        for name, rows in ledgers.items()]).collect()}
    last = F.max_by(F.struct("entry_no", *ANCHOR_FIELDS), F.col("entry_no"))
    return in_memory(_all([
        rows.where(F.col("entry_no") == F.lit(top[name]["entry_no"]).cast("bigint")).agg(last.alias("a")).select(
            F.lit(name).alias("ledger"), F.lit(top[name]["rows"]).cast("bigint").alias("rows"), "a.entry_no", *[f"a.{c}" for c in ANCHOR_FIELDS])
        for name, rows in ledgers.items()]))


def anchor_matches(parsed: DataFrame, anchors: DataFrame) -> DataFrame:
    """First line of each export file equal to its ledger's anchor.

    Lines whose key fields do not parse are NULL there and never match.
    """
    a = anchors.select("ledger", *[F.col(c).alias(f"anchor_{c}") for c in ANCHOR_FIELDS])
    cond = [parsed["ledger"] == a["ledger"]] + [parsed[c] == a[f"anchor_{c}"] for c in ANCHOR_FIELDS]
    return (parsed.join(F.broadcast(a), cond, "inner")
            .groupBy(parsed["file_name"]).agg(F.min(parsed["line_no"]).alias("match_line_no")))


def load_cutoffs(files: DataFrame, anchors: DataFrame, matches: DataFrame) -> DataFrame:
    """Per (ledger, file_name): the anchor match and the line number below
    which lines are new.  An empty ledger takes every line; a non-empty
    ledger without a match takes none (and cannot load)."""
    joined = files.join(anchors.select("ledger", "rows", F.col("entry_no").alias("max_entry_no"),
                                       F.col("txn_date").alias("anchor_date")), "ledger", "left") \
        .join(matches, "file_name", "left")
    empty = F.coalesce(F.col("rows"), F.lit(0)) == 0
    cutoff = (F.when(empty, F.lit(None).cast("bigint"))
              .otherwise(F.col("match_line_no")))
    return joined.select("ledger", "file_name", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                         "max_entry_no", "anchor_date", "match_line_no",
                         empty.alias("empty_ledger"), cutoff.alias("cutoff"))


def lines_above(parsed: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Lines above the anchor match (every line for an empty ledger)."""
    c = cutoffs.select("ledger", "file_name", "cutoff", "empty_ledger", "max_entry_no", "anchor_date")
    return (parsed.join(F.broadcast(c), ["ledger", "file_name"], "inner")
            .where(F.col("empty_ledger") | (F.col("line_no") < F.col("cutoff"))))


def consecutive_order(df: DataFrame, group_col: str, key: Column, name: str,
                      rows_per_bucket: int = 2_000_000, sizes: dict | None = None) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ascending ``key`` order.

    A group no larger than ``rows_per_bucket`` is numbered by one window.
    A larger group is first cut into key ranges at approximate quantiles,
    each range is numbered on its own and offset by the sizes of the ranges
    before it, so no task ever holds more than about ``rows_per_bucket`` rows.
    Keys are expected to be unique within a group.  ``sizes`` (rows per
    group), when already known, saves counting them again.
    """
    keyed = df.withColumn("_key", key)
    if sizes is None:
        sizes = {r[group_col]: r["n"] for r in
                 keyed.groupBy(group_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    big = {g: n for g, n in sizes.items() if n > rows_per_bucket}
    if not big:
        w = Window.partitionBy(group_col).orderBy("_key")
        return keyed.withColumn(name, F.row_number().over(w).cast("bigint")).drop("_key")
    bucket = F.lit(0)
    for g, n in big.items():
        k = math.ceil(n / rows_per_bucket)
        probs = [i / k for i in range(1, k)]
        cuts = keyed.where(F.col(group_col) == g).agg(
            F.percentile_approx("_key", probs, 10000).alias("q")).first()["q"]
        cut_arr = F.array(*[F.lit(v) for v in sorted(set(cuts))])
        bucket = F.when(F.col(group_col) == g, F.size(F.filter(cut_arr, lambda x: x < F.col("_key")))) \
            .otherwise(bucket)
    bucketed = keyed.withColumn("_bucket", bucket)
    counts = bucketed.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(group_col, "_bucket").orderBy("_key")
    return (bucketed.join(F.broadcast(offsets), [group_col, "_bucket"])
            .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
            .drop("_key", "_bucket", "_off"))
