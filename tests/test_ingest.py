"""Exports dropped into a folder load exactly once, wherever a run breaks off.
The export files are made up for the tests, newest entry first."""

from __future__ import annotations

import os

import pytest

from stockcast.plans import refresh
from stockcast.plans.loads import replay_exports
from stockcast.streaming import ingest
from tests.test_loads import Broken, export, lines_df, make_store, stored

__all__ = ["make_store"]

HEADER = "ID,Type,Status,Closes,TransactionDate,OriginalQty,RemainingQty,ActualCost,InventoryCost,UnitPrice,CumulativeCost,Comment\n"
#: What each export lists; the ledger starts with a.
EXPORTS = {"IC ISSUES 2022-01-07.csv": "cba", "IC ISSUES 2022-01-14.csv": "dcba", "IC ISSUES 2022-01-21.csv": "edcba"}


def drop(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w") as f:
            f.write(HEADER + "".join(",".join(r[2:]) + "\n" for r in export(*EXPORTS[name])))


def rows(frame):
    return sorted((r["file_name"], r["line_no"], r["load_order"], r["part_id"]) for r in frame.collect())


@pytest.mark.parametrize("point", ["before the load", "after the load"])
def test_stream_broken_at_each_file_loses_nothing(spark, make_store, scratch_dir, monkeypatch, point):
    store = make_store(stored("a"))
    waiting, archive = os.path.join(scratch_dir, "drop"), os.path.join(scratch_dir, "archive")
    drop(waiting, reversed(EXPORTS))
    broken_at, load = set(), refresh.load_ledger_exports

    def break_once(spark, store, lines, files, batch):
        name = files.first()["file_name"]
        first = name not in broken_at
        broken_at.add(name)
        if first and point == "before the load":
            raise Broken
        result = load(spark, store, lines, files=files, batch=batch)
        if first:
            raise Broken
        return result

    monkeypatch.setattr(ingest, "load_ledger_exports", break_once)
    for n in range(len(EXPORTS)):
        with pytest.raises(Exception, match="Broken"):
            ingest.run_export_ingest(spark, store, waiting, archive, os.path.join(scratch_dir, "checkpoint"))
        # Files leave the folder only after their batch is committed.
        assert len(os.listdir(waiting)) - sum(f.startswith(".") for f in os.listdir(waiting)) == len(EXPORTS) - n
    ingest.run_export_ingest(spark, store, waiting, archive, os.path.join(scratch_dir, "checkpoint"))
    lines = lines_df(spark, [r for name, parts in EXPORTS.items() for r in export(*parts, file_name=name)])
    expected = rows(replay_exports(spark, {n: store.start.ledger(n) for n in ("issues", "receipts", "adjustments")}, lines))
    assert rows(ingest.ingested_rows(store)) == expected and [r[3] for r in expected] == ["P-C", "P-B", "P-D", "P-E"]
    assert sorted(f for f in os.listdir(archive) if f.endswith(".csv")) == sorted(EXPORTS) and not [f for f in os.listdir(waiting) if f.endswith(".csv")]
