"""Missed days are worked through one by one, also if the run keeps breaking off.
All tables and export files are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockcast.plans import catch_up
from stockcast.plans.refresh import appended_in_batch
from stockcast.sources.store import InventoryStore
from stockcast.sources.tables import Inventory
from tests.tables import move, stock, write_tables
from tests.test_ingest import HEADER
from tests.test_loads import REC, Broken, export, stored

ISSUES = {"IC ISSUES 2022-01-07.csv": "cba", "IC ISSUES 2022-01-14.csv": "edcba", "IC ISSUES 2022-01-21.csv": "ed"}
SNAPSHOTS = {"IC PARTS_ON_HAND 2022-01-07.csv": "7", "IC PARTS_ON_HAND 2022-01-14.csv": "oops", "IC PARTS_ON_HAND 2022-01-28.csv": "28"}


@pytest.fixture
def make_run(spark, scratch_dir):
    tables = write_tables(spark, os.path.join(scratch_dir, "tables"), parts=[(p, p, "RFD1" if p == "P-B" else None, None) for p, *_ in REC.values()],
                          issues=stored("a"), receipts=[move("P-A", "2021-05-05", 3, "PO # 1")], on_hand=[stock("P-A", 1)])

    def make(name):
        folders = {f: os.path.join(scratch_dir, name, f) for f in ("ledgers", "snapshots", "archive", "report")}
        os.makedirs(folders["ledgers"])
        os.makedirs(folders["snapshots"])
        for file_name, parts in ISSUES.items():
            with open(os.path.join(folders["ledgers"], file_name), "w") as f:
                f.write(HEADER + "".join(",".join(r[2:]) + "\n" for r in export(*parts)))
        for file_name, quantity in SNAPSHOTS.items():
            with open(os.path.join(folders["snapshots"], file_name), "w") as f:
                f.write(",".join(["ID"] * 19) + "\n" + ",".join(["P-A", quantity, *["0"] * 17]) + "\n")
        store = InventoryStore(Inventory(spark, tables), os.path.join(scratch_dir, name, "store"))
        return store, folders, lambda: catch_up.refresh_catch_up(spark, store, *folders.values())
    return make


def listed(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".csv")) if os.path.exists(folder) else []


def test_run_that_keeps_breaking_off_gives_the_same_reports(spark, make_run, monkeypatch):
    store, folders, run = make_run("whole")
    reports = sorted(map(repr, run().collect()))
    days = {d: [r["part_id"] for r in run().where((F.col("run_date") == d) & (F.col("report_group") == "all")).orderBy("part_id").collect()]
            for d in ("2022-01-07", "2022-01-14", "2022-01-21", "2022-01-28")}
    assert days == {"2022-01-07": ["P-A", "P-B", "P-C"], **{d: ["P-A", "P-B", "P-C", "P-D", "P-E"] for d in list(days)[1:]}}
    on_hand = [r["quantity"] for r in run().where("part_id = 'P-A' AND report_group = 'all'").orderBy("run_date").collect()]
    assert on_hand == [7, 7, 7, 28]
    assert sorted(map(repr, run().collect())) == reports
    assert listed(folders["ledgers"]) == listed(folders["snapshots"]) == []
    refused = ["IC ISSUES 2022-01-21.csv", "IC PARTS_ON_HAND 2022-01-14.csv"]
    assert listed(os.path.join(folders["archive"], "refused")) == refused[1:]
    assert len(listed(folders["archive"])) == 5

    broken_store, broken_folders, again = make_run("broken")
    publish, move_into, calls = broken_store.publish, catch_up.fs.move_into, {"n": 0}

    def sometimes(step):
        """Break off before every third and after every fifth step."""
        def do(*args):
            calls["n"] += 1
            if calls["n"] % 3 == 0:
                raise Broken
            step(*args)
            if calls["n"] % 5 == 0:
                raise Broken
        return do

    monkeypatch.setattr(broken_store, "publish", sometimes(publish))
    monkeypatch.setattr(catch_up.fs, "move_into", sometimes(move_into))
    for breaks in range(40):
        try:
            got = again()
            break
        except Broken:
            pass
    assert breaks > 5 and sorted(map(repr, got.collect())) == reports
    assert sorted(map(tuple, appended_in_batch(broken_store).collect())) == sorted(map(tuple, appended_in_batch(store).collect()))
    assert listed(broken_folders["archive"]) == listed(folders["archive"])
