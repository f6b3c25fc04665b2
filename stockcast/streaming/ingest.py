"""Drop-folder ingestion of accounting exports with Structured Streaming.

Export files arriving in a folder are read as a file stream, one file per
micro-batch, with an explicit all-text schema.  ``foreachBatch`` applies each
file by the same rules as the batch jobs: incremental ledger load, snapshot
replacement.

Nothing is lost or loaded twice, wherever a run breaks off.  The checkpoint ties
each file to one micro-batch, so a restart repeats the batch that was not
committed, with the same file.  A load is named by its stream, batch and file
and is published in one step, so a repeated batch finds it done.  A file stays in
the drop folder until its batch has been committed; then it moves to the archive:
at the start of the next batch, at the end of a run that takes what is there, or
when the stream is next started.

Files are taken in the order of the dates in their names.  The stream itself goes
by modification time, so waiting files get times in that order first.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from hashlib import md5
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockcast.plans.refresh import appended_in_batch, load_ledger_exports, replace_snapshot
from stockcast.sources import files
from stockcast.sources.exports import (LEDGER_KEYWORDS, csv_options, export_day, export_schema, finish_lines, target_of,
                                       with_file_columns)
from stockcast.sources.schemas import LEDGER_EXPORT_FIELDS, SNAPSHOT_EXPORT_FIELDS
from stockcast.sources.store import InventoryStore

log = logging.getLogger(__name__)


class DropFolder:
    """The exports in a drop folder, seen together with a stream's checkpoint:
    its log says which files each batch took and which batches are committed."""

    def __init__(self, spark: SparkSession, folder: str, archive_dir: str, checkpoint: str):
        self.spark, self.folder, self.archive_dir, self.checkpoint = spark, folder.rstrip("/"), archive_dir, checkpoint

    def _log(self, name: str) -> list[str]:
        return files.read_text(self.spark, f"{self.checkpoint}/{name}").splitlines()[1:]

    def taken(self) -> dict[tuple[str, int], bool]:
        """(name, modification time) of each file that a batch took, and whether that batch is committed."""
        committed = [int(n) for n in files.list_names(self.spark, f"{self.checkpoint}/commits", dirs=False) if n.isdigit()]
        last = json.loads(self._log(f"offsets/{max(committed)}")[-1])["logOffset"] if committed else -1
        logs = [n for n in files.list_names(self.spark, f"{self.checkpoint}/sources/0", dirs=False) if n.removesuffix(".compact").isdigit()]
        entries = [json.loads(line) for n in logs for line in self._log(f"sources/0/{n}")]
        return {(unquote(e["path"]).rpartition("/")[2], e["timestamp"]): e["batchId"] <= last for e in entries}

    def archive_committed(self) -> None:
        taken = self.taken()
        names = {name for name, _ in taken}
        for name, _, when in files.details(self.spark, self.folder):
            if taken.get((name, when)):
                files.move_into(self.spark, f"{self.folder}/{name}", self.archive_dir)
            elif name in names and (name, when) not in taken:
                log.warning("%s stays in %s: a stream takes each file name once", name, self.folder)

    def order_by_date(self) -> None:
        """Give waiting files modification times in the order of the dates in
        their names, ties by name, unless they have them."""
        names = {name for name, _ in self.taken()}
        waiting = sorted((export_day(name) or "", name, when) for name, _, when in files.details(self.spark, self.folder) if name not in names)
        if any(a[2] >= b[2] for a, b in pairwise(waiting)):
            first = int(time.time()) - len(waiting)
            for i, (_, name, _) in enumerate(waiting):
                files.set_modified(self.spark, f"{self.folder}/{name}", 1000 * (first + i))


def export_stream(spark: SparkSession, folder: str, fields: list[str], numbered: bool = False) -> DataFrame:
    """Streaming DataFrame of the export lines arriving in ``folder``, a file at a time."""
    reader = (csv_options(spark.readStream.schema(export_schema(fields, numbered)))
              .option("maxFilesPerTrigger", 1).option("pathGlobFilter", "*.csv"))
    return with_file_columns(reader.csv(folder), fields, numbered)


def apply_ledger_export(store: InventoryStore, lines: DataFrame, file_name: str, batch: str) -> None:
    """Load one ledger export; a file that names no ledger is left out."""
    spark = store.spark
    target = (spark.createDataFrame([(file_name,)], "file_name string")
              .select(target_of("file_name", LEDGER_KEYWORDS).alias("ledger"), "file_name").where(F.col("ledger").isNotNull()))
    for s in load_ledger_exports(spark, store, lines, files=target, batch=batch).statuses:
        if s.error:
            log.error("export %s not loaded: %s", file_name, s.error)


def apply_snapshot_export(store: InventoryStore, lines: DataFrame, file_name: str, batch: str) -> None:
    """Make one snapshot export current, unless it is bad or older."""
    result = replace_snapshot(store.spark, store, lines)
    if result.error:
        log.error("snapshot export %s not applied: %s", file_name, result.error)


def _run(spark: SparkSession, store: InventoryStore, apply: Callable[[InventoryStore, DataFrame, str, str], None], fields: list[str],
         drop_folder: str, archive_dir: str, checkpoint: str, numbered: bool, available_now: bool) -> StreamingQuery:
    drop = DropFolder(spark, drop_folder, archive_dir, checkpoint)
    stream = md5(checkpoint.encode()).hexdigest()[:12]
    drop.archive_committed()
    drop.order_by_date()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        drop.archive_committed()
        # One file a batch, so one name reaches the driver; a file without lines has none.
        for row in batch.select("file_name").distinct().collect():
            name = row["file_name"]
            apply(store, finish_lines(batch, fields, numbered), name, f"{stream}-{batch_id}-{name}")

    writer = export_stream(spark, drop_folder, fields, numbered).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    drop.archive_committed()
    return query


def run_export_ingest(spark: SparkSession, store: InventoryStore, drop_folder: str, archive_dir: str, checkpoint: str,
                      numbered: bool = False, available_now: bool = True) -> StreamingQuery:
    """Run (or resume) the ledger export stream.  With ``available_now`` it
    loads and archives the files present and returns when it is done;
    otherwise it returns the running query."""
    return _run(spark, store, apply_ledger_export, LEDGER_EXPORT_FIELDS, drop_folder, archive_dir, checkpoint, numbered, available_now)


def run_snapshot_ingest(spark: SparkSession, store: InventoryStore, drop_folder: str, archive_dir: str, checkpoint: str,
                        numbered: bool = False, available_now: bool = True) -> StreamingQuery:
    """Run (or resume) the snapshot export stream, like ``run_export_ingest``."""
    return _run(spark, store, apply_snapshot_export, SNAPSHOT_EXPORT_FIELDS, drop_folder, archive_dir, checkpoint, numbered, available_now)


def ingested_rows(store: InventoryStore) -> DataFrame:
    """Every row the loads appended to the store, with file, line and the
    load order running across all loads of its ledger."""
    return appended_in_batch(store).select(
        "ledger", "file_name", "line_no", F.col("history_order").alias("load_order"),
        "part_id", "txn_date", "original_qty", "comment")
