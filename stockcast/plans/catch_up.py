"""Maintenance runs over the store: working through missed days, and rewriting
the ledgers by year.

``refresh_catch_up`` takes every export date that waits in the drop folders,
oldest first, and does for each what a refresh on that day would have done: load
its ledger exports, replace the snapshot, write the dated report, archive the
files.  What became of each file is stored in one step with its rows, so a run
that breaks off is continued where it stopped.

``ledger_compaction`` rewrites the ledgers by calendar year and sums them up.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.plans.refresh import export_report, load_ledger_exports, read_report, replace_snapshot, report_rows
from stockcast.session import work_dir
from stockcast.sources import files as fs
from stockcast.sources.exports import EXPORT_KEYWORDS, export_day, read_export_folder
from stockcast.sources.schemas import LEDGER_EXPORT_FIELDS, SNAPSHOT_EXPORT_FIELDS
from stockcast.sources.store import InventoryStore
from stockcast.sources.tables import Inventory

log = logging.getLogger(__name__)


def waiting_exports(spark: SparkSession, folder: str) -> dict[str, dict[str, list[tuple[str, str]]]]:
    """The exports in a drop folder by date and target table: (name, key) in
    name order.  The key tells apart files that had one name at different times."""
    found: dict = defaultdict(lambda: defaultdict(list))
    for name, size, when in fs.details(spark, folder):
        target = next((t for keyword, t in EXPORT_KEYWORDS.items() if keyword in name), None)
        if name.endswith(".csv") and target and export_day(name):
            found[export_day(name)][target].append((name, f"{name}|{size}|{when}"))
        elif not name.startswith("."):
            log.warning("%s names no date or no table and stays in %s", name, folder)
    return found


def _lines(spark: SparkSession, folder: str, fields: list[str], names: list[str], numbered: bool) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_export_folder(spark, folder, fields, glob=n, numbered=numbered) for n in names])


def _refresh_day(spark: SparkSession, store: InventoryStore, day: str, ledgers: dict, snapshots: list, ledger_folder: str,
                 snapshot_folder: str, archive_dir: str, out_dir: str, numbered: bool, cfg: ForecastConfig) -> None:
    done = store.state().outcomes
    files = {name: key for exports in ledgers.values() for name, key in exports}
    if done and not any(key in done for key in [*files.values(), *(key for _, key in snapshots)]):
        store.note({}, fresh=True)  # left by a day that was finished
        done = {}
    # Exports of one ledger follow each other; those of different ledgers load together.
    for together in zip_longest(*([(target, *f) for f in exports] for target, exports in ledgers.items())):
        new = [(target, name) for target, name, key in filter(None, together) if key not in done]
        if new:
            load_ledger_exports(spark, store, _lines(spark, ledger_folder, LEDGER_EXPORT_FIELDS, [n for _, n in new], numbered),
                                files=spark.createDataFrame(new, "ledger string, file_name string"), keys=files)
    for name, key in snapshots:
        if key not in done:
            result = replace_snapshot(spark, store, _lines(spark, snapshot_folder, SNAPSHOT_EXPORT_FIELDS, [name], numbered))
            store.note({key: result.error})
    done = store.state().outcomes
    report = f"report of {day} after {sum(not k.startswith('report') for k in done)} files"
    if report not in done:
        export_report(spark, store, out_dir, day, cfg)
        store.note({report: None})
    for folder, exports in ((ledger_folder, files.items()), (snapshot_folder, snapshots)):
        for name, key in exports:
            fs.move_into(spark, f"{folder.rstrip('/')}/{name}", f"{archive_dir.rstrip('/')}/refused" if done[key] else archive_dir)
    store.note({}, fresh=True)


def refresh_catch_up(spark: SparkSession, store: InventoryStore, ledger_folder: str, snapshot_folder: str, archive_dir: str,
                     out_dir: str, numbered: bool = False, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refresh and report for every waiting export date, oldest first; returns
    the reports of all dates in ``out_dir``, those of earlier runs included.

    A refused export leaves its table unchanged, is logged and goes to the
    folder ``refused`` in the archive; later files, reports and dates go on.
    """
    ledgers, snapshots = waiting_exports(spark, ledger_folder), waiting_exports(spark, snapshot_folder)
    for day in sorted({*ledgers, *snapshots}):
        of_ledgers = {t: f for t, f in ledgers.get(day, {}).items() if t != "on_hand"}
        _refresh_day(spark, store, day, of_ledgers, snapshots.get(day, {}).get("on_hand", []), ledger_folder, snapshot_folder,
                     archive_dir, out_dir, numbered, cfg)
    schema = report_rows(store, cfg).schema
    days = [n.partition("=")[2] for n in fs.list_names(spark, out_dir, dirs=True) if n.startswith("run_date=")]
    none = spark.createDataFrame([], schema).select(F.lit("").alias("run_date"), "*")
    return reduce(DataFrame.unionByName, [read_report(spark, out_dir, day, schema) for day in days], none)


def ledger_years(store: InventoryStore) -> DataFrame:
    """Per ledger and calendar year: rows, summed quantity, parts and the range of entry numbers."""
    return (store.pieces(store.state()).groupBy("ledger", F.col("txn_year").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("original_qty").alias("qty"), F.count_distinct("part_id").alias("parts"),
        F.min("entry_no").alias("first_entry_no"), F.max("entry_no").alias("last_entry_no")))


def ledger_compaction(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Rewrite the ledgers of a store (by default a new one over the tables in
    ``root``) by calendar year and return what each year holds, as read back."""
    store = InventoryStore(Inventory(spark, root), store_dir or work_dir(spark, "ledgers"))
    store.compact()
    return ledger_years(store)


# --- equivalent SQL -----------------------------------------------------------
LEDGER_COMPACTION_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS ledger, CAST(year(txn_date) AS INTEGER) AS year, count(*) AS rows, CAST(sum(original_qty) AS BIGINT) AS qty,
       count(DISTINCT part_id) AS parts, min(entry_no) AS first_entry_no, max(entry_no) AS last_entry_no
FROM ic_{name} GROUP BY ALL""" for name in ("issues", "receipts", "adjustments"))
