"""Export loading: which file to load, how its lines parse, where it meets the
stored ledger, and what an incremental load would append.

These jobs leave the ledgers alone; ``stockcast.plans.refresh`` writes to them
with the same plans.  The export lines come as a DataFrame with ``file_name``,
``line_no`` and the text fields, either from the export tables or from CSV
files read by ``stockcast.sources.exports.read_export_folder``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators.incremental import (anchor_matches, consecutive_order, in_memory, ledger_anchors, lines_above,
                                             load_cutoffs)
from stockcast.operators.stock import available_quantity_col
from stockcast.session import work_dir
from stockcast.sources.exports import (LEDGER_KEYWORDS, SNAPSHOT_KEYWORDS, date_in_name, newest_files, parse_ledger_lines,
                                       parse_snapshot_lines, target_of)
from stockcast.sources.schemas import RECORD_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_MONEY
from stockcast.sources.store import write_quarantine
from stockcast.sources.tables import LEDGERS, Inventory

APPEND_COLUMNS = ["ledger", "line_no", "load_order"] + RECORD_COLUMNS


@dataclass
class LedgerLoadPlan:
    """Lazy plan of one incremental load of every ledger."""

    cutoffs: DataFrame      # per ledger file: anchor, match and cutoff
    new_lines: DataFrame    # parsed lines above the anchor match


@dataclass
class LedgerLoadStatus:
    ledger: str
    file_name: str | None
    new_lines: int
    invalid_lines: int
    error: str | None


def plan_ledger_load(ledgers: dict[str, DataFrame], lines: DataFrame, anchors: DataFrame | None = None,
                     files: DataFrame | None = None) -> LedgerLoadPlan:
    """Plan the load of each ledger's newest export file (or of ``files``,
    (ledger, file_name) rows) against ``anchors`` (by default the last stored
    rows of ``ledgers``).

    The files, anchors and matches are a row per file at most and are looked up
    first, so whatever reads the new lines is one pass over those files."""
    anchors = anchors if anchors is not None else ledger_anchors(ledgers)
    if files is None:
        files = newest_files(lines, LEDGER_KEYWORDS).select(F.col("target").alias("ledger"), "file_name")
    files = in_memory(files)
    current = parse_ledger_lines(lines.where(F.col("file_name").isin([r["file_name"] for r in files.collect()])))
    cutoffs = in_memory(load_cutoffs(files, anchors, anchor_matches(current, anchors)))
    return LedgerLoadPlan(cutoffs=cutoffs, new_lines=lines_above(current, cutoffs))


def load_statuses(plan: LedgerLoadPlan) -> list[LedgerLoadStatus]:
    """Outcome per ledger (at most one row per ledger reaches the driver)."""
    counts = plan.new_lines.groupBy("ledger").agg(F.count(F.lit(1)).alias("n"),
                                                  F.count_if(~F.col("valid")).alias("bad"))
    rows = plan.cutoffs.join(counts, "ledger", "left").collect()
    out = []
    for r in rows:
        n, bad = r["n"] or 0, r["bad"] or 0
        if not r["empty_ledger"] and r["match_line_no"] is None:
            err = f"the last stored row was not found in {r['file_name']}"
        elif bad:
            err = f"{bad} of {n} new lines of {r['file_name']} do not parse"
        else:
            err = None
        out.append(LedgerLoadStatus(r["ledger"], r["file_name"], n, bad, err))
    return out


def appended_rows(plan: LedgerLoadPlan, ok: list[LedgerLoadStatus]) -> DataFrame:
    """The new lines of the loadable ledgers, with ``load_order`` (1 = bottom
    line, the oldest) and the ``entry_no`` each will be stored under."""
    names = [s.ledger for s in ok]
    rows = plan.new_lines.where(F.col("ledger").isin(names) if names else F.lit(False))
    ordered = consecutive_order(rows, "ledger", -F.col("line_no"), "load_order",
                                sizes={s.ledger: s.new_lines for s in ok})
    return ordered.withColumn("entry_no", F.coalesce("max_entry_no", F.lit(0).cast("bigint")) + F.col("load_order"))


def _ledgers(inv: Inventory) -> dict[str, DataFrame]:
    return {name: inv.ledger(name) for name in LEDGERS}


def latest_export_file(spark: SparkSession, root: str) -> DataFrame:
    """Per target table, the newest export file and its number of lines."""
    inv = Inventory(spark, root)
    return newest_files(inv.ledger_exports, LEDGER_KEYWORDS).unionByName(newest_files(inv.on_hand_export, SNAPSHOT_KEYWORDS))


def ledger_export_parse(spark: SparkSession, root: str) -> DataFrame:
    """Ledger export lines typed by position, each marked valid or not."""
    return parse_ledger_lines(Inventory(spark, root).ledger_exports).drop("bad_fields")


def snapshot_export_parse(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot export lines typed by position, each marked valid or not."""
    return parse_snapshot_lines(Inventory(spark, root).on_hand_export).drop("bad_fields")


def ledger_anchor(spark: SparkSession, root: str) -> DataFrame:
    """The last loaded row and the row count of each stored ledger."""
    return ledger_anchors(_ledgers(Inventory(spark, root)))


def anchor_match_position(spark: SparkSession, root: str) -> DataFrame:
    """Where each ledger's newest export meets the stored ledger, and how
    many lines lie above that point."""
    inv = Inventory(spark, root)
    plan = plan_ledger_load(_ledgers(inv), inv.ledger_exports)
    above = plan.new_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("above"))
    c = plan.cutoffs.join(above, "file_name", "left")
    new_lines = F.when(F.col("empty_ledger") | F.col("match_line_no").isNotNull(), F.coalesce("above", F.lit(0).cast("bigint")))
    return c.select("ledger", "file_name", "match_line_no", new_lines.alias("new_lines"))


def ledger_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The rows an incremental load of every ledger's newest export appends:
    the lines above the anchor match, oldest first.  A ledger whose anchor is
    not found, or whose new lines do not all parse, appends nothing."""
    inv = Inventory(spark, root)
    plan = plan_ledger_load(_ledgers(inv), inv.ledger_exports)
    ok = [s for s in load_statuses(plan) if s.error is None]
    return appended_rows(plan, ok).select(*APPEND_COLUMNS)


def backdated_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """New valid export lines dated before the last loaded row."""
    inv = Inventory(spark, root)
    new = plan_ledger_load(_ledgers(inv), inv.ledger_exports).new_lines
    late = new.where(F.col("valid") & (F.col("txn_date") < F.col("anchor_date")))
    return late.select("ledger", "line_no", "part_id", "txn_date", "original_qty",
                       F.datediff("anchor_date", "txn_date").cast("int").alias("days_late"))


def export_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines about to be loaded that repeat another one of the same export
    field for field.  A ledger whose load is refused has none."""
    inv = Inventory(spark, root)
    plan = plan_ledger_load(_ledgers(inv), inv.ledger_exports)
    loadable = [s.ledger for s in load_statuses(plan) if s.error is None]
    new = plan.new_lines.where(F.col("ledger").isin(loadable))
    groups = (new.groupBy("ledger", *RECORD_COLUMNS)
              .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_nos")))
    return groups.where(F.col("n") >= 2).select("ledger", "part_id", "txn_date", "original_qty", "line_nos")


def export_line_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every export line that cannot be loaded, the fields at fault and
    whether it lies in the part of its file that a load would take.

    The lines are written to ``out_dir`` (by default a new folder under the
    session's working folder), a folder per export, and returned as read back."""
    inv = Inventory(spark, root)
    files = (inv.ledger_exports.select("file_name").distinct()
             .withColumn("ledger", target_of("file_name", LEDGER_KEYWORDS)).where(F.col("ledger").isNotNull()))
    plan = plan_ledger_load(_ledgers(inv), inv.ledger_exports, files=files)
    new_keys = plan.new_lines.select("file_name", "line_no", F.lit("new").alias("position"))
    ledger_bad = (parse_ledger_lines(inv.ledger_exports).where(~F.col("valid"))
                  .join(new_keys, ["file_name", "line_no"], "left")
                  .select("file_name", "line_no", "bad_fields",
                          F.coalesce("position", F.lit("old")).alias("position")))
    snap_bad = (parse_snapshot_lines(inv.on_hand_export).where(~F.col("valid"))
                .select("file_name", "line_no", "bad_fields", F.lit("new").alias("position")))
    bad, out_dir = ledger_bad.unionByName(snap_bad), out_dir or work_dir(spark, "bad-lines")
    write_quarantine(bad, out_dir)
    return spark.read.schema(bad.schema).parquet(out_dir).select(*bad.columns)


def newest_snapshot_lines(on_hand_export: DataFrame) -> DataFrame:
    newest = newest_files(on_hand_export, SNAPSHOT_KEYWORDS)
    return on_hand_export.join(F.broadcast(newest.select("file_name")), "file_name", "left_semi")


def snapshot_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Parts added, removed or changed by replacing the stored snapshot with
    the valid lines of the newest snapshot export."""
    inv = Inventory(spark, root)
    new = parse_snapshot_lines(newest_snapshot_lines(inv.on_hand_export)).where("valid")
    figures = SNAPSHOT_COLUMNS[1:]
    old = inv.on_hand.select("part_id", *[F.col(c).alias(f"old_{c}") for c in figures],
                             F.lit(True).alias("in_old"))
    fresh = new.select("part_id", *[F.col(c).alias(f"new_{c}") for c in figures], F.lit(True).alias("in_new"))
    both = old.join(fresh, "part_id", "full")
    differs = F.lit(False)
    for c in figures:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("in_new").isNull(), F.lit("removed"))
              .when(F.col("in_old").isNull(), F.lit("added"))
              .when(differs, F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("part_id", "change", available_quantity_col("old_").alias("old_quantity"),
                    available_quantity_col("new_").alias("new_quantity")))


def export_files_in_order(lines: DataFrame) -> list[tuple[str, str]]:
    """(ledger, file_name) of every ledger export file, in ascending order of
    the date in the name, ties by name.  One row per file reaches the driver."""
    files = (lines.select("file_name").distinct()
             .select("file_name", target_of("file_name", LEDGER_KEYWORDS).alias("ledger"),
                     date_in_name("file_name").alias("d"))
             .where(F.col("ledger").isNotNull())
             .orderBy(F.col("d").asc_nulls_first(), "file_name").collect())
    return [(r["ledger"], r["file_name"]) for r in files]


def replay_exports(spark: SparkSession, ledgers: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Apply every ledger export file in date order, each anchored on the
    ledger left by the steps before it; returns every appended line with its
    file and a ``load_order`` running across the steps of its ledger.

    The loop runs over files, not rows: each step is one Spark plan, and only
    its outcome (a count and the new anchor row) reaches the driver.
    """
    anchors = {r["ledger"]: r.asDict() for r in ledger_anchors(ledgers).collect()}
    done = {name: 0 for name in anchors}
    steps = []
    schema = "ledger string, rows bigint, entry_no bigint, part_id string, txn_date date, " \
             "comment string, original_qty bigint"
    for ledger, file_name in export_files_in_order(lines):
        a = anchors[ledger]
        anchor_df = spark.createDataFrame([a], schema)
        files = spark.createDataFrame([(ledger, file_name)], "ledger string, file_name string")
        plan = plan_ledger_load(ledgers, lines, anchors=anchor_df, files=files)
        status = load_statuses(plan)[0]
        if status.error is not None or status.new_lines == 0:
            continue
        rows = appended_rows(plan, [status]).withColumn("load_order", F.col("load_order") + F.lit(done[ledger]))
        top = rows.orderBy(F.col("line_no").asc()).select("entry_no", "part_id", "txn_date", "comment",
                                                          "original_qty").first()
        anchors[ledger] = {"ledger": ledger, "rows": a["rows"] + status.new_lines,
                           "entry_no": top["entry_no"], "part_id": top["part_id"], "txn_date": top["txn_date"],
                           "comment": top["comment"], "original_qty": top["original_qty"]}
        done[ledger] += status.new_lines
        steps.append(rows)
    empty = spark.createDataFrame([], "ledger string, file_name string, line_no bigint, load_order bigint, "
                                      "part_id string, txn_date date, original_qty bigint, comment string")
    out = empty
    for rows in steps:
        out = out.unionByName(rows.select(*empty.columns))
    return out


def export_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the load history from every stored ledger export file."""
    inv = Inventory(spark, root)
    return replay_exports(spark, _ledgers(inv), inv.ledger_exports)



# --- equivalent SQL -----------------------------------------------------------
LATEST_EXPORT_FILE_SQL = """
WITH f AS (SELECT file_name, count(*) AS lines FROM ledger_exports GROUP BY file_name),
s AS (SELECT file_name, count(*) AS lines FROM on_hand_export GROUP BY file_name),
t AS (SELECT 'issues' AS target, * FROM f WHERE contains(file_name, 'IC ISSUES')
      UNION ALL SELECT 'receipts', * FROM f WHERE contains(file_name, 'IC RECEIPTS')
      UNION ALL SELECT 'adjustments', * FROM f WHERE contains(file_name, 'IC ADJUSTMENTS')
      UNION ALL SELECT 'on_hand', * FROM s WHERE contains(file_name, 'IC PARTS_ON_HAND'))
SELECT target, file_name, lines FROM (
  SELECT *, row_number() OVER (
           PARTITION BY target
           ORDER BY try_strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')
                    DESC NULLS LAST, file_name DESC) AS rn
  FROM t) r
WHERE rn = 1"""

LEDGER_ANCHOR_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS ledger, (SELECT count(*) FROM ic_{name}) AS rows, a.entry_no, a.part_id, a.txn_date, "
    f"a.comment, a.original_qty FROM (SELECT 1 AS one) d "
    f"LEFT JOIN (SELECT * FROM ic_{name} ORDER BY entry_no DESC LIMIT 1) a ON true"
    for name in LEDGERS)


def _int_sql(col: str, type_name: str = "BIGINT") -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({col}) AS {type_name}) END")


def _money_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


_US_DATE_SQL = (
    "CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN "
    "TRY_CAST(concat(split_part(trim(transaction_date), '/', 3), '-', "
    "lpad(split_part(trim(transaction_date), '/', 1), 2, '0'), '-', "
    "lpad(split_part(trim(transaction_date), '/', 2), 2, '0')) AS DATE) END")

LEDGER_EXPORT_PARSE_SQL = f"""
WITH typed AS (
  SELECT file_name, line_no,
         CASE WHEN contains(file_name, 'IC ISSUES') THEN 'issues'
              WHEN contains(file_name, 'IC RECEIPTS') THEN 'receipts'
              WHEN contains(file_name, 'IC ADJUSTMENTS') THEN 'adjustments' END AS ledger,
         id AS part_id, {_int_sql("type", "INTEGER")} AS txn_type, {_int_sql("status", "INTEGER")} AS status,
         {_int_sql("closes", "INTEGER")} AS closes, {_US_DATE_SQL} AS txn_date,
         {_int_sql("original_qty")} AS original_qty, {_int_sql("remaining_qty")} AS remaining_qty,
         {_money_sql("actual_cost")} AS actual_cost, {_money_sql("inventory_cost")} AS inventory_cost,
         {_money_sql("unit_price")} AS unit_price, {_money_sql("cumulative_cost")} AS cumulative_cost,
         comment
  FROM ledger_exports)
SELECT *, (part_id IS NOT NULL AND txn_type IS NOT NULL AND status IS NOT NULL AND closes IS NOT NULL
           AND txn_date IS NOT NULL AND original_qty IS NOT NULL AND remaining_qty IS NOT NULL
           AND actual_cost IS NOT NULL AND inventory_cost IS NOT NULL AND unit_price IS NOT NULL
           AND cumulative_cost IS NOT NULL) AS valid
FROM typed"""

_SNAPSHOT_FIGURES_SQL = SNAPSHOT_COLUMNS[2:]

SNAPSHOT_EXPORT_PARSE_SQL = f"""
WITH typed AS (
  SELECT file_name, line_no, id AS part_id,
         CASE WHEN regexp_full_match(trim(on_hand_qty), '[+-]?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(round_even(TRY_CAST(trim(on_hand_qty) AS DECIMAL(38, 10)), 0) AS BIGINT) END
           AS on_hand_qty,
         {", ".join(f"{_money_sql(c) if c in SNAPSHOT_MONEY else _int_sql(c)} AS {c}"
                    for c in _SNAPSHOT_FIGURES_SQL)}
  FROM on_hand_export)
SELECT *, (part_id IS NOT NULL AND on_hand_qty IS NOT NULL AND
           {" AND ".join(f"{c} IS NOT NULL" for c in _SNAPSHOT_FIGURES_SQL)}) AS valid
FROM typed"""

# The newest export of each ledger against the ledger's last stored row.
_LOAD_STATE_CTES_SQL = f"""
parsed AS ({LEDGER_EXPORT_PARSE_SQL}),
anchors AS ({LEDGER_ANCHOR_SQL}),
newest AS (SELECT target AS ledger, file_name FROM ({LATEST_EXPORT_FILE_SQL}) f WHERE target <> 'on_hand'),
cur AS (SELECT p.* FROM parsed p JOIN newest n ON n.ledger = p.ledger AND n.file_name = p.file_name),
matches AS (
  SELECT c.ledger, min(c.line_no) AS match_line_no
  FROM cur c JOIN anchors a ON a.ledger = c.ledger AND c.part_id = a.part_id AND c.txn_date = a.txn_date
       AND c.comment = a.comment AND c.original_qty = a.original_qty
  GROUP BY c.ledger),
state AS (
  SELECT n.ledger, n.file_name, a.rows, a.txn_date AS anchor_date, m.match_line_no
  FROM newest n JOIN anchors a ON a.ledger = n.ledger LEFT JOIN matches m ON m.ledger = n.ledger),
above AS (
  SELECT c.*, s.anchor_date FROM cur c JOIN state s ON s.ledger = c.ledger
  WHERE s.rows = 0 OR c.line_no < s.match_line_no),
ok AS (SELECT s.ledger FROM state s
       WHERE (s.rows = 0 OR s.match_line_no IS NOT NULL)
         AND NOT EXISTS (SELECT 1 FROM above b WHERE b.ledger = s.ledger AND NOT b.valid))"""

ANCHOR_MATCH_POSITION_SQL = f"""WITH {_LOAD_STATE_CTES_SQL}
SELECT s.ledger, s.file_name, s.match_line_no,
       CASE WHEN s.rows = 0 THEN (SELECT count(*) FROM ledger_exports e WHERE e.file_name = s.file_name)
            WHEN s.match_line_no IS NULL THEN NULL
            ELSE (SELECT count(*) FROM ledger_exports e
                  WHERE e.file_name = s.file_name AND e.line_no < s.match_line_no) END AS new_lines
FROM state s"""

BACKDATED_EXPORT_LINES_SQL = f"""WITH {_LOAD_STATE_CTES_SQL}
SELECT ledger, line_no, part_id, txn_date, original_qty, CAST(anchor_date - txn_date AS INTEGER) AS days_late
FROM above WHERE valid AND txn_date < anchor_date"""

EXPORT_REPEATED_LINES_SQL = f"""WITH {_LOAD_STATE_CTES_SQL}
SELECT ledger, part_id, txn_date, original_qty, list_sort(list(line_no)) AS line_nos
FROM above WHERE ledger IN (SELECT ledger FROM ok)
GROUP BY ledger, part_id, txn_type, status, closes, txn_date, original_qty, remaining_qty, actual_cost,
         inventory_cost, unit_price, cumulative_cost, comment
HAVING count(*) >= 2"""

LEDGER_INCREMENTAL_LOAD_SQL = f"""WITH {_LOAD_STATE_CTES_SQL}
SELECT ledger, line_no, row_number() OVER (PARTITION BY ledger ORDER BY line_no DESC) AS load_order,
       part_id, txn_type, status, closes, txn_date, original_qty, remaining_qty, actual_cost, inventory_cost,
       unit_price, cumulative_cost, comment
FROM above WHERE ledger IN (SELECT ledger FROM ok)"""

NEWEST_SNAPSHOT_CTES_SQL = f"""
snap_parsed AS ({SNAPSHOT_EXPORT_PARSE_SQL}),
snap_newest AS (SELECT file_name FROM ({LATEST_EXPORT_FILE_SQL}) f WHERE target = 'on_hand'),
snap_new AS (SELECT p.* FROM snap_parsed p JOIN snap_newest n ON n.file_name = p.file_name)"""

SNAPSHOT_CHANGE_SET_SQL = f"""WITH {NEWEST_SNAPSHOT_CTES_SQL},
fresh AS (SELECT * FROM snap_new WHERE valid)
SELECT coalesce(o.part_id, f.part_id) AS part_id,
       CASE WHEN f.part_id IS NULL THEN 'removed' WHEN o.part_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.on_hand_qty + o.on_order_qty - o.committed_qty AS old_quantity,
       f.on_hand_qty + f.on_order_qty - f.committed_qty AS new_quantity
FROM ic_on_hand o FULL JOIN fresh f ON o.part_id = f.part_id
WHERE o.part_id IS NULL OR f.part_id IS NULL
   OR {" OR ".join(f"o.{c} IS DISTINCT FROM f.{c}" for c in SNAPSHOT_COLUMNS[1:])}"""

SNAPSHOT_REPLACE_SQL = f"""WITH {NEWEST_SNAPSHOT_CTES_SQL},
bad AS (SELECT count(*) AS n FROM snap_new WHERE NOT valid)
SELECT {", ".join(SNAPSHOT_COLUMNS)} FROM snap_new WHERE (SELECT n FROM bad) = 0
UNION ALL
SELECT {", ".join(SNAPSHOT_COLUMNS)} FROM ic_on_hand WHERE (SELECT n FROM bad) > 0"""

_LEDGER_FIELD_CHECKS_SQL = [("id", "part_id"), ("type", "txn_type"), ("status", "status"), ("closes", "closes"),
                            ("transaction_date", "txn_date"), ("original_qty", "original_qty"),
                            ("remaining_qty", "remaining_qty"), ("actual_cost", "actual_cost"),
                            ("inventory_cost", "inventory_cost"), ("unit_price", "unit_price"),
                            ("cumulative_cost", "cumulative_cost")]

EXPORT_LINE_AUDIT_SQL = f"""
WITH parsed AS ({LEDGER_EXPORT_PARSE_SQL}),
anchors AS ({LEDGER_ANCHOR_SQL}),
file_match AS (
  SELECT p.file_name, min(p.line_no) AS m
  FROM parsed p JOIN anchors a ON a.ledger = p.ledger AND p.part_id = a.part_id AND p.txn_date = a.txn_date
       AND p.comment = a.comment AND p.original_qty = a.original_qty
  GROUP BY p.file_name),
snap AS ({SNAPSHOT_EXPORT_PARSE_SQL})
SELECT p.file_name, p.line_no,
       list_filter([{", ".join(f"CASE WHEN p.{c} IS NULL THEN '{f}' END" for f, c in _LEDGER_FIELD_CHECKS_SQL)}],
                   lambda x: x IS NOT NULL) AS bad_fields,
       CASE WHEN a.rows = 0 OR p.line_no < fm.m THEN 'new' ELSE 'old' END AS position
FROM parsed p JOIN anchors a ON a.ledger = p.ledger LEFT JOIN file_match fm ON fm.file_name = p.file_name
WHERE NOT p.valid
UNION ALL
SELECT s.file_name, s.line_no,
       list_filter([CASE WHEN s.part_id IS NULL THEN 'id' END,
                    {", ".join(f"CASE WHEN s.{c} IS NULL THEN '{c}' END" for c in SNAPSHOT_COLUMNS[1:])}],
                   lambda x: x IS NOT NULL),
       'new'
FROM snap s WHERE NOT s.valid"""
