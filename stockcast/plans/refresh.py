"""Refresh jobs: load the newest exports into the store and write the dated
vendor report.

``load_ledger_exports`` appends the new lines of each ledger export,
``replace_snapshot`` makes a valid snapshot export the current snapshot,
``export_report`` writes the four-section report for a run date and
``refresh_and_report`` runs the three in order, as one refresh of the
application.

A load is published in one step, with its rows and where they come from: it has
happened or it has not, and can be repeated under its batch name.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.plans.loads import (LedgerLoadStatus, appended_rows, load_statuses, newest_snapshot_lines,
                                   plan_ledger_load)
from stockcast.plans.reports import (VENDOR_REPORTS_CTE_SQL, detail_from_tables, report_from_detail,
                                     tag_report_groups)
from stockcast.session import work_dir
from stockcast.sources import files as fs
from stockcast.sources.exports import (SNAPSHOT_EXPORT_FIELDS, date_in_name, parse_ledger_lines,
                                       parse_snapshot_lines, read_export_folder, target_of)
from stockcast.sources.tables import Inventory
from stockcast.sources.schemas import LEDGER_EXPORT_FIELDS, RECORD_COLUMNS, SNAPSHOT_COLUMNS
from stockcast.sources.store import InventoryStore

log = logging.getLogger(__name__)

APPENDED_COLUMNS = ["ledger", "file_name", "line_no", "load_order", "history_order", "entry_no"] + RECORD_COLUMNS


@dataclass
class LoadResult:
    appended: DataFrame
    statuses: list[LedgerLoadStatus]


@dataclass
class SnapshotResult:
    snapshot: DataFrame
    version: int | None
    error: str | None


def _quarantine_ledger_lines(store: InventoryStore, lines: DataFrame, file_names: list[str]) -> None:
    if not file_names:
        return
    bad = (parse_ledger_lines(lines.where(F.col("file_name").isin(file_names)))
           .where(~F.col("valid")).select("file_name", "line_no", "bad_fields"))
    text = lines.select("file_name", "line_no", F.to_json(F.struct(*LEDGER_EXPORT_FIELDS)).alias("text"))
    store.quarantine(bad.join(text, ["file_name", "line_no"]))


def load_ledger_exports(spark: SparkSession, store: InventoryStore, lines: DataFrame, files: DataFrame | None = None,
                        batch: str | None = None, keys: dict[str, str] | None = None) -> LoadResult:
    """Append the not-yet-loaded lines of each ledger's newest export (or of
    ``files``: one (ledger, file_name) row per ledger) to the store.

    A ledger whose last stored row is not found in its file, or whose new
    lines do not all parse, is left unchanged and reported; its bad lines go
    to the quarantine.  Loading an export twice appends nothing, because the
    second run finds the first run's last row at the top of the file; a longer
    export under the same name appends its new lines.  A ``batch`` that has
    been loaded is not loaded again.  With ``keys`` (by file name), the outcome of
    each file is stored under its key in the same step as the rows.
    """
    batch = batch or uuid.uuid4().hex
    if store.has_batch(batch):
        return LoadResult(appended=appended_in_batch(store, batch), statuses=[])
    state = store.state()
    plan = plan_ledger_load({}, lines, anchors=store.anchors(state), files=files)
    statuses = load_statuses(plan)
    for s in statuses:
        if s.error:
            log.error("ledger %s not loaded: %s", s.ledger, s.error)
    _quarantine_ledger_lines(store, lines, [s.file_name for s in statuses if s.invalid_lines])
    outcomes = {keys[s.file_name]: s.error for s in statuses} if keys else {}
    ok = [s for s in statuses if s.error is None and s.new_lines > 0]
    if outcomes and not ok:
        store.note(outcomes)
    if ok:
        prior = F.lit(0)
        for name, row in store.last_rows(state).items():
            prior = F.when(F.col("ledger") == name, F.lit(row["appended"])).otherwise(prior)
        store.append(appended_rows(plan, ok).withColumn("history_order", F.col("load_order") + prior), batch, outcomes)
    return LoadResult(appended=appended_in_batch(store, batch), statuses=statuses)


def appended_in_batch(store: InventoryStore, batch: str | None = None) -> DataFrame:
    """Appended ledger rows (of one batch, or all) with their file, line and load orders."""
    return store.appended(batch).select(*APPENDED_COLUMNS)


def replace_snapshot(spark: SparkSession, store: InventoryStore, lines: DataFrame) -> SnapshotResult:
    """Make the newest snapshot export the current snapshot if every line
    parses; otherwise keep the current snapshot and quarantine the bad lines.
    An export older than the current snapshot is left out without an error."""
    newest = newest_snapshot_lines(lines)
    parsed = parse_snapshot_lines(newest)
    counts = parsed.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valid")).alias("bad"),
                        F.max(date_in_name("file_name")).alias("taken")).first()
    if counts["n"] == 0:
        return SnapshotResult(store.on_hand, store.current_snapshot_version(), "no snapshot export found")
    current = store.current_snapshot_date()
    if counts["taken"] and current and counts["taken"] < current:
        return SnapshotResult(store.on_hand, store.current_snapshot_version(), None)
    if counts["bad"]:
        store.quarantine(parsed.where(~F.col("valid")).select("file_name", "line_no", "bad_fields", F.lit(None).cast("string").alias("text")))
        err = f"{counts['bad']} of {counts['n']} snapshot lines do not parse"
        log.error("snapshot not replaced: %s", err)
        return SnapshotResult(store.on_hand, store.current_snapshot_version(), err)
    version = store.write_snapshot(parsed.select(*SNAPSHOT_COLUMNS), counts["taken"])
    return SnapshotResult(store.on_hand, version, None)


def report_rows(tables: Inventory | InventoryStore, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The four-section vendor report of some tables."""
    detail = detail_from_tables(tables.parts, tables.issues, tables.ledger("receipts", cfg.years), tables.on_hand,
                                tables.invoices, cfg)
    return tag_report_groups(report_from_detail(detail, cfg), cfg.vendor_groups)


def _editions(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in fs.list_names(spark, folder, dirs=True) if n.startswith("edition=")]


def export_report(spark: SparkSession, tables: Inventory | InventoryStore, out_dir: str, run_date: str | None = None,
                  cfg: ForecastConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Write the dated report, a folder per run date and report group, and
    return what was written for that date as read back.  ``run_date`` defaults
    to today.

    A rerun writes a new edition of its date beside the old one and leaves other
    dates alone.  An edition counts once Spark has committed it, so a rerun that
    fails leaves the old report readable, and one that succeeds replaces all
    sections, also those without rows.  Replaced editions are hidden (their
    names then begin with a dot), so that other readers of the folder find one.
    """
    run_date = run_date or _dt.date.today().isoformat()
    _dt.date.fromisoformat(run_date)
    rows = report_rows(tables, cfg)
    folder = f"{out_dir.rstrip('/')}/run_date={run_date}"
    old = _editions(spark, folder)
    number = max((int(n.partition("=")[2]) for n in old), default=0) + 1
    writer = rows.write.partitionBy("report_group")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(f"{folder}/edition={number:06d}")
    for name in old:
        fs.rename(spark, f"{folder}/{name}", f"{folder}/.{name}")
    return read_report(spark, out_dir, run_date, rows.schema, fmt)


def read_report(spark: SparkSession, out_dir: str, run_date: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The newest complete edition of a date's report."""
    folder = f"{out_dir.rstrip('/')}/run_date={run_date}"
    done = [n for n in _editions(spark, folder) if fs.exists(spark, f"{folder}/{n}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no report for {run_date} in {out_dir}")
    rows = spark.read.schema(schema).format(fmt).option("header", True).load(f"{folder}/{done[-1]}")
    return rows.select(F.lit(run_date).alias("run_date"), "report_group", *[c for c in schema.names if c != "report_group"])


def refresh_and_report(spark: SparkSession, store: InventoryStore, ledger_lines: DataFrame,
                       snapshot_lines: DataFrame, out_dir: str, run_date: str | None = None,
                       update: bool = True, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """One refresh: append the three ledgers, replace the snapshot, then write
    the dated report from the tables as they now stand.  A failed load leaves
    its table unchanged and the report still runs; ``update=False`` skips
    both loads."""
    if update:
        load_ledger_exports(spark, store, ledger_lines)
        replace_snapshot(spark, store, snapshot_lines)
    return export_report(spark, store, out_dir, run_date, cfg)


def _archive(spark: SparkSession, lines: DataFrame, loaded: dict[str, str], archive_dir: str) -> None:
    """Move the files of each loaded target to the archive: the loaded one and
    those with an older date in their names, which it supersedes."""
    found = lines.select("file_name", "file_path", target_of("file_name").alias("target"), date_in_name("file_name").alias("day")).distinct().collect()
    days = {r["file_name"]: r["day"] or _dt.date.min for r in found}
    for r in found:
        newest = loaded.get(r["target"])
        if newest and days[r["file_name"]] <= days[newest]:
            fs.move_into(spark, r["file_path"], archive_dir)


def ingest_export_folder(spark: SparkSession, store: InventoryStore, folder: str, archive_dir: str,
                         numbered: bool = False) -> LoadResult:
    """Load the newest ledger exports found in ``folder`` into the store and
    move the files of each ledger that loaded (or had nothing new), older ones
    included, to ``archive_dir``; a file that could not be loaded stays."""
    lines = read_export_folder(spark, folder, LEDGER_EXPORT_FIELDS, numbered=numbered)
    result = load_ledger_exports(spark, store, lines)
    _archive(spark, lines, {s.ledger: s.file_name for s in result.statuses if s.error is None and s.file_name}, archive_dir)
    return result


def ingest_snapshot_folder(spark: SparkSession, store: InventoryStore, folder: str, archive_dir: str,
                           numbered: bool = False) -> SnapshotResult:
    """Replace the snapshot by the newest snapshot export in ``folder`` and
    archive that file, and older ones, once it is current."""
    lines = read_export_folder(spark, folder, SNAPSHOT_EXPORT_FIELDS, numbered=numbered)
    result = replace_snapshot(spark, store, lines)
    newest = newest_snapshot_lines(lines).select("file_name", target_of("file_name").alias("target")).first()
    if result.error is None and newest is not None:
        _archive(spark, lines, {newest["target"]: newest["file_name"]}, archive_dir)
    return result


def report_export(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
                  cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the dated four-section vendor report of the tables in ``root``
    to ``out_dir`` (by default a new folder under the session's working
    folder) and return it as read back.  ``run_date`` defaults to today."""
    inv = Inventory(spark, root)
    out_dir = out_dir or work_dir(spark, "vendor-report")
    return export_report(spark, inv, out_dir, run_date, cfg)


def refresh_from_folders(spark: SparkSession, store: InventoryStore, ledger_folder: str, snapshot_folder: str,
                         archive_dir: str, out_dir: str, run_date: str | None = None, update: bool = True,
                         numbered: bool = False, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The application's whole run from drop folders: load the three ledger
    exports, replace the snapshot, archive what was consumed, then write the
    dated report from the refreshed store."""
    if update:
        ingest_export_folder(spark, store, ledger_folder, archive_dir, numbered)
        ingest_snapshot_folder(spark, store, snapshot_folder, archive_dir, numbered)
    return export_report(spark, store, out_dir, run_date, cfg)


# --- equivalent SQL -----------------------------------------------------------
REPORT_EXPORT_SQL = f"""WITH {VENDOR_REPORTS_CTE_SQL}
SELECT '2022-01-14' AS run_date, * FROM sections"""
