"""Accounting exports: CSV files of ledger lines and snapshot lines.

An export has one header row and binds its fields by position.  Ledger
exports list the newest entry first, so the position of a line matters: it is
kept as ``line_no`` (1 = first line after the header).

``read_export_folder`` reads every CSV of a folder as text and numbers the
lines of each file without a global sort: each file split is numbered on its
own, in the order the reader produces its rows, and offset by the line counts
of the splits before it.  The export *tables* (``ledger_exports``,
``on_hand_export``) already carry ``file_name`` and ``line_no`` and are used
as they are.

The parsers type the text fields by position and flag every line: a field
that does not parse is NULL and lists its name in ``bad_fields``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.functions.columns import (date_in_name, parse_int, parse_money,
                                         parse_rounded_quantity, parse_us_date)
from stockcast.sources.schemas import (LEDGER_EXPORT_FIELDS, SNAPSHOT_COLUMNS, SNAPSHOT_EXPORT_FIELDS,
                                       SNAPSHOT_MONEY, text_schema)

# Export file keywords and the table each one loads, in the order the
# application loads them.
EXPORT_KEYWORDS = {
    "IC ISSUES": "issues",
    "IC RECEIPTS": "receipts",
    "IC ADJUSTMENTS": "adjustments",
    "IC PARTS_ON_HAND": "on_hand",
}
LEDGER_KEYWORDS = {k: v for k, v in EXPORT_KEYWORDS.items() if v != "on_hand"}
SNAPSHOT_KEYWORDS = {k: v for k, v in EXPORT_KEYWORDS.items() if v == "on_hand"}

# A value that never occurs in an export, used as the CSV null marker so
# that empty fields are read as empty text rather than NULL.
_NO_NULL_MARKER = "\u0000<no-null>\u0000"


def target_of(file_name: str | Column, keywords: dict[str, str] = EXPORT_KEYWORDS) -> Column:
    """The table a file loads, from the keyword its name contains
    (case-sensitive), or NULL."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    out = None
    for keyword, target in keywords.items():
        out = (F.when(c.contains(keyword), F.lit(target)) if out is None
               else out.when(c.contains(keyword), F.lit(target)))
    return out


def export_day(file_name: str) -> str | None:
    """The yyyy-MM-dd date in an export's name, if it has one."""
    found = re.search(r"\d{4}-\d{2}-\d{2}", file_name)
    try:
        return _dt.date.fromisoformat(found[0]).isoformat() if found else None
    except ValueError:
        return None


def csv_options(reader, multiline: bool = False):
    """Reader options for an accounting export: one header row, ``"`` quoting,
    and empty fields read as empty text."""
    return (reader.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
            .option("nullValue", _NO_NULL_MARKER).option("multiLine", multiline))


def export_schema(fields: list[str], numbered: bool):
    """All-text schema of an export file; a *numbered* export carries its
    line number as a leading column instead of relying on line order."""
    return text_schema((["line_no"] if numbered else []) + fields)


def with_file_columns(raw: DataFrame, fields: list[str], numbered: bool) -> DataFrame:
    """Select the source file's name, path and split start next to the fields."""
    cols = [F.url_decode(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start")]
    if numbered:
        cols.append(F.col("line_no"))
    # CSV has no NULL: an empty or missing field is empty text.
    return raw.select(*cols, *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields])


def read_export_folder(spark: SparkSession, folder: str, fields: list[str], glob: str = "*.csv",
                       numbered: bool = False, multiline: bool = False) -> DataFrame:
    """Lines of every CSV export in ``folder`` as text, by position, with
    ``file_name``, ``file_path`` and ``line_no``.

    Quoted fields may contain commas; set ``multiline`` when they may contain
    line breaks (that makes each file a single split).
    """
    raw = csv_options(spark.read.schema(export_schema(fields, numbered)), multiline) \
        .option("pathGlobFilter", glob).csv(folder)
    return finish_lines(with_file_columns(raw, fields, numbered), fields, numbered)


def finish_lines(tagged: DataFrame, fields: list[str], numbered: bool) -> DataFrame:
    """Typed ``line_no`` for numbered exports, positions for plain ones."""
    if numbered:
        return tagged.select("file_name", "file_path",
                             F.trim("line_no").try_cast("bigint").alias("line_no"), *fields)
    return number_lines(tagged, fields)


def number_lines(tagged: DataFrame, fields: list[str]) -> DataFrame:
    """Add the 1-based ``line_no`` to rows read from CSV files.

    Rows of one file split keep their reading order (a monotonically
    increasing id within the split's task); splits are ordered by their
    start offset.  The per-split counts are one row per split, so the
    offsets are computed on a tiny table and broadcast.
    """
    tagged = tagged.withColumn("read_id", F.monotonically_increasing_id())
    sizes = tagged.groupBy("file_name", "block_start").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "block_start",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file_name", "block_start").orderBy("read_id")
    numbered = (tagged.join(F.broadcast(offsets), ["file_name", "block_start"])
                .withColumn("line_no", (F.col("offset") + F.row_number().over(within)).cast("bigint")))
    return numbered.select("file_name", "file_path", "line_no", *fields)


def newest_files(lines: DataFrame, keywords: dict[str, str] = EXPORT_KEYWORDS) -> DataFrame:
    """Per target table, the export file to load: the latest yyyy-MM-dd date
    in the name, ties to the greatest name; with its number of lines."""
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    tags = F.array_compact(F.array(*[F.when(F.col("file_name").contains(k), F.lit(t))
                                     for k, t in keywords.items()]))
    per_target = files.withColumn("target", F.explode(tags))
    newest = per_target.groupBy("target").agg(F.max_by(
        F.struct("file_name", "lines"), F.struct(date_in_name("file_name"), F.col("file_name"))).alias("f"))
    return newest.select("target", "f.file_name", "f.lines")


def _bad_fields(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Type ledger export lines into the ledger record, by position.

    Integer fields take an optional sign and digits after blanks are
    removed; money fields also an optional fraction; the date is month/day/
    year with optional zero padding.  ``id`` and ``comment`` are kept as
    they are ('' stays ''); a line without an id cannot be loaded.
    """
    t = {f: F.col(f) for f in LEDGER_EXPORT_FIELDS}
    typed = {
        "part_id": t["id"],
        "txn_type": parse_int(t["type"], "int"),
        "status": parse_int(t["status"], "int"),
        "closes": parse_int(t["closes"], "int"),
        "txn_date": parse_us_date(t["transaction_date"]),
        "original_qty": parse_int(t["original_qty"]),
        "remaining_qty": parse_int(t["remaining_qty"]),
        "actual_cost": parse_money(t["actual_cost"]),
        "inventory_cost": parse_money(t["inventory_cost"]),
        "unit_price": parse_money(t["unit_price"]),
        "cumulative_cost": parse_money(t["cumulative_cost"]),
        "comment": t["comment"],
    }
    by_field = dict(zip(LEDGER_EXPORT_FIELDS, typed))
    checks = [(f, F.col(f"_t_{by_field[f]}").isNull()) for f in LEDGER_EXPORT_FIELDS if f != "comment"]
    staged = lines.select("file_name", "line_no", *[typed[c].alias(f"_t_{c}") for c in typed])
    out = staged.select(
        "file_name", "line_no", target_of("file_name", LEDGER_KEYWORDS).alias("ledger"),
        *[F.col(f"_t_{c}").alias(c) for c in typed],
        _bad_fields(checks).alias("bad_fields"))
    return out.withColumn("valid", F.size("bad_fields") == 0)


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Type snapshot export lines into the on-hand snapshot, by position.

    The on-hand quantity may be fractional and is rounded half to even; the
    other quantities are whole numbers and the sales and cost fields money.
    """
    typed = {"part_id": F.col("id")}
    for src, col in zip(SNAPSHOT_EXPORT_FIELDS[1:], SNAPSHOT_COLUMNS[1:]):
        if col == "on_hand_qty":
            typed[col] = parse_rounded_quantity(F.col(src))
        elif col in SNAPSHOT_MONEY:
            typed[col] = parse_money(F.col(src))
        else:
            typed[col] = parse_int(F.col(src))
    staged = lines.select("file_name", "line_no", *[typed[c].alias(f"_t_{c}") for c in typed])
    checks = [(f, F.col(f"_t_{c}").isNull()) for f, c in zip(SNAPSHOT_EXPORT_FIELDS, SNAPSHOT_COLUMNS)]
    out = staged.select("file_name", "line_no", *[F.col(f"_t_{c}").alias(c) for c in typed],
                        _bad_fields(checks).alias("bad_fields"))
    return out.withColumn("valid", F.size("bad_fields") == 0)
