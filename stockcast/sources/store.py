"""The inventory store: the tables a refresh writes to.

The tables it starts from are only read.  What refreshes add lies under one
root folder (local, HDFS or an object store):

======================================  =====================================
``state/N.json``                        what the store consists of; the file
                                        with the highest number is in force
``ledgers/piece=ID/ledger=L/txn_year=Y/``  ledger rows, one piece per load,
                                        with the file and line of each row
``on_hand/version=N/``                  snapshot versions; the current one is
                                        the highest whose write committed
``quarantine/file_name=F/``             lines of an export that can't be loaded
======================================  =====================================

A ledger is its starting table and the pieces that the state names.  A load
first writes its piece and then publishes a new state, which is one rename: the
load has happened, or it has not.  The state also keeps each ledger's row count
and last row, observed while they are written, so that the next load need not
read the ledger to continue it.

``compact`` rewrites everything into one piece of few files a year.  Readers keep
the state they began with, so they see the old files or the new ones.

Snapshot version numbers begin with the date of the export they come from, so
an older snapshot can never become current.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from stockcast.operators.incremental import ANCHOR_FIELDS, ANCHOR_SCHEMA, ledger_anchors
from stockcast.sources import files
from stockcast.sources.schemas import LEDGER_SCHEMA, SNAPSHOT_SCHEMA
from stockcast.sources.tables import LEDGERS, Inventory

#: Where an appended row comes from and its place in its load and among all appended rows of its ledger.
ORIGIN_SCHEMA = StructType([
    StructField("batch", StringType()), StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("load_order", LongType()), StructField("history_order", LongType())])
PIECE_SCHEMA = StructType([*LEDGER_SCHEMA.fields, *ORIGIN_SCHEMA.fields,
                           StructField("ledger", StringType()), StructField("txn_year", IntegerType())])
#: Rows of one file after compaction.
ROWS_PER_FILE = 5_000_000
VERSIONS_A_DAY = 1000
_VERSION = re.compile(r"^version=(\d+)$")


@dataclass
class StoreState:
    """What the store consists of.

    ``started``: the starting tables still count; after a compaction the pieces
    hold their rows too.  ``last``: per ledger its row count (``rows``), the rows
    appended to it (``appended``) and its last row.  ``outcomes``: what became of
    the exports of a run that is not finished yet.
    """

    number: int = 0
    started: bool = True
    pieces: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    last: dict[str, dict] = field(default_factory=dict)
    outcomes: dict[str, str | None] = field(default_factory=dict)


class InventoryStore:
    """The tables under ``start.root`` and what was added under ``root``.  One
    job at a time may write; a second one fails when it publishes."""

    def __init__(self, start: Inventory, root: str):
        self.start, self.root = start, root.rstrip("/")

    @property
    def spark(self) -> SparkSession:
        return self.start.spark

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- state ---------------------------------------------------------
    def state(self) -> StoreState:
        names = [n for n in files.list_names(self.spark, self.path("state"), dirs=False) if re.fullmatch(r"\d+\.json", n)]
        return StoreState(**json.loads(files.read_text(self.spark, f"{self.path('state')}/{names[-1]}"))) if names else StoreState()

    def publish(self, state: StoreState) -> None:
        """Put the next state in force, in one step."""
        state.number += 1
        files.write_new_text(self.spark, f"{self.path('state')}/{state.number:010d}.json", json.dumps(vars(state), ensure_ascii=False))

    # -- reading -------------------------------------------------------
    @property
    def parts(self) -> DataFrame:
        return self.start.parts

    @property
    def invoices(self) -> DataFrame:
        return self.start.invoices

    def pieces(self, state: StoreState) -> DataFrame:
        """The rows of all pieces, with their ledger, year and origin."""
        folder = self.path("ledgers")
        if not state.pieces:
            return self.spark.createDataFrame([], PIECE_SCHEMA)
        return (self.spark.read.schema(PIECE_SCHEMA).option("basePath", folder)
                .parquet(*[f"{folder}/piece={p}" for p in state.pieces]))

    def ledger(self, name: str, years: list[int] | None = None) -> DataFrame:
        """A ledger, or its rows dated in some consecutive calendar years; the
        folders of other years are not read."""
        state, columns = self.state(), LEDGER_SCHEMA.fieldNames()
        added = self.pieces(state).where(F.col("ledger") == name)
        if years:
            added = added.where(F.col("txn_year").between(years[0], years[-1]))
        added = added.select(*columns)
        return self.start.ledger(name, years).select(*columns).unionByName(added) if state.started else added

    @property
    def issues(self) -> DataFrame:
        return self.ledger("issues")

    @property
    def receipts(self) -> DataFrame:
        return self.ledger("receipts")

    @property
    def adjustments(self) -> DataFrame:
        return self.ledger("adjustments")

    def has_batch(self, batch: str) -> bool:
        return batch in self.state().batches

    def appended(self, batch: str | None = None) -> DataFrame:
        """The rows of one load, or of all."""
        rows = self.pieces(self.state())
        return rows.where(F.col("batch").isNotNull() if batch is None else F.col("batch") == batch)

    @cached_property
    def _first_last_rows(self) -> dict[str, dict]:
        return {r["ledger"]: {**r.asDict(), "txn_date": r["txn_date"] and r["txn_date"].isoformat(), "appended": 0}
                for r in ledger_anchors({name: self.start.ledger(name) for name in LEDGERS}).collect()}

    def last_rows(self, state: StoreState) -> dict[str, dict]:
        """Per ledger its row count, the number of appended rows and its last
        row.  The starting tables are read for this only before the first load."""
        return state.last or {name: dict(row) for name, row in self._first_last_rows.items()}

    def anchors(self, state: StoreState | None = None) -> DataFrame:
        """The last loaded row and the row count of each ledger."""
        rows = [{**row, "txn_date": row["txn_date"] and _dt.date.fromisoformat(row["txn_date"])}
                for row in self.last_rows(state or self.state()).values()]
        return self.spark.createDataFrame([tuple(r[c] for c in ANCHOR_SCHEMA.names) for r in rows], ANCHOR_SCHEMA)

    def snapshot_versions(self) -> list[int]:
        """The version numbers of all snapshot folders, committed or not."""
        found = [_VERSION.match(n) for n in files.list_names(self.spark, self.path("on_hand"), dirs=True)]
        return sorted(int(m.group(1)) for m in found if m)

    def current_snapshot_version(self) -> int | None:
        return next((v for v in reversed(self.snapshot_versions()) if files.exists(self.spark, f"{self.snapshot_path(v)}/_SUCCESS")), None)

    def snapshot_path(self, version: int) -> str:
        return f"{self.path('on_hand')}/version={version:08d}"

    @property
    def on_hand(self) -> DataFrame:
        v = self.current_snapshot_version()
        if v is None:
            return self.start.on_hand
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.snapshot_path(v))

    # -- writing -------------------------------------------------------
    def _write_piece(self, rows: DataFrame) -> tuple[str, dict[str, dict]]:
        """Write rows of any ledgers as a new piece.  Returns its name and, per
        ledger with rows, how many there are and which comes last."""
        piece, seen = uuid.uuid4().hex, Observation()
        one = {name: F.col("ledger") == name for name in LEDGERS}
        last = F.struct("entry_no", *ANCHOR_FIELDS)
        rows = rows.select(*PIECE_SCHEMA.names).observe(
            seen, *[F.count_if(is_one).alias(f"{name}_rows") for name, is_one in one.items()],
            *[F.to_json(F.max(F.when(is_one, last)), {"ignoreNullFields": "false"}).alias(name) for name, is_one in one.items()])
        rows.write.partitionBy("ledger", "txn_year").parquet(f"{self.path('ledgers')}/piece={piece}")
        totals = seen.get
        return piece, {name: {"ledger": name, "rows": totals[f"{name}_rows"], **json.loads(totals[name])} for name in LEDGERS if totals[name]}

    def append(self, rows: DataFrame, batch: str, outcomes: dict[str, str | None] | None = None) -> None:
        """Add the rows of one load, and note ``outcomes`` with them in the same
        step.  A batch that has been added is not added again."""
        state = self.state()
        if batch in state.batches:
            return
        last = self.last_rows(state)
        piece, written = self._write_piece(rows.withColumns({"batch": F.lit(batch), "txn_year": F.year("txn_date")}))
        for name, row in written.items():
            before = last[name]
            last[name] = {**row, "rows": before["rows"] + row["rows"], "appended": before["appended"] + row["rows"]}
        state.last = last
        state.pieces.append(piece)
        state.batches.append(batch)
        state.outcomes.update(outcomes or {})
        self.publish(state)

    def note(self, outcomes: dict[str, str | None], fresh: bool = False) -> None:
        """Store the outcomes of steps that add no rows; ``fresh`` forgets earlier ones."""
        state = self.state()
        state.outcomes = outcomes if fresh else {**state.outcomes, **outcomes}
        self.publish(state)

    def compact(self) -> None:
        """Rewrite all ledgers into files of bounded size, by year and in load
        order.  Until the new files are complete and published, the old ones
        stay in force; they are left in place for readers that began with them."""
        state = self.state()
        rows = self.pieces(state)
        if state.started:
            for name in LEDGERS:
                first = self.start.ledger(name).withColumns({"ledger": F.lit(name), "txn_year": F.year("txn_date")})
                rows = rows.unionByName(first, allowMissingColumns=True)
        state.last = self.last_rows(state)
        n_files = max(math.ceil(sum(row["rows"] for row in state.last.values()) / ROWS_PER_FILE), 1)
        order = ["ledger", "txn_year", "entry_no"]
        piece, written = self._write_piece(rows.repartitionByRange(n_files, *order).sortWithinPartitions(*order))
        if {name: row["rows"] for name, row in written.items()} != {name: row["rows"] for name, row in state.last.items() if row["rows"]}:
            raise RuntimeError("the rewritten ledgers do not have the rows of the old ones; nothing was changed")
        state.pieces, state.started = [piece], False
        self.publish(state)

    def write_snapshot(self, rows: DataFrame, taken: _dt.date | None = None) -> int:
        """Write ``rows``, exported on the day ``taken``, as a new snapshot
        version.  Versions are never reused, even after a failed write."""
        first = int(f"{taken:%Y%m%d}") * VERSIONS_A_DAY if taken else 0
        known = [v for v in self.snapshot_versions() if not taken or v // VERSIONS_A_DAY == first // VERSIONS_A_DAY]
        version = max([first, *known]) + 1
        rows.select(*SNAPSHOT_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(
            self.snapshot_path(version))
        return version

    def current_snapshot_date(self) -> _dt.date | None:
        day = (self.current_snapshot_version() or 0) // VERSIONS_A_DAY
        return _dt.datetime.strptime(str(day), "%Y%m%d").date() if day else None

    def quarantine(self, bad_lines: DataFrame) -> None:
        write_quarantine(bad_lines, self.path("quarantine"))


def write_quarantine(bad_lines: DataFrame, folder: str) -> None:
    """Write lines that can't be loaded, a folder per export.  Writing those of
    an export again replaces them."""
    (bad_lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(folder))
