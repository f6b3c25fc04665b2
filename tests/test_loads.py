"""Incremental ledger loads, snapshot replacement and report export against
a store in a fresh folder.  Stored rows a, b, c were loaded in that order,
so c is the anchor; exports list the newest line first."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockcast.plans import refresh
from stockcast.plans.refresh import (appended_in_batch, export_report, ingest_export_folder, load_ledger_exports, read_report,
                                     replace_snapshot, report_rows)
from stockcast.sources.store import InventoryStore
from stockcast.sources.tables import Inventory
from tests.tables import LEDGER_EXPORTS_SCHEMA, ON_HAND_EXPORT_SCHEMA, move, stock, write_tables

FILE = "IC ISSUES 2022-01-14.csv"
REC = {  # name: (part, date, qty, comment)
    "a": ("P-A", "2021-12-01", 1, "Invoice # 1"),
    "b": ("P-B", "2021-12-02", 2, "Invoice # 2"),
    "c": ("P-C", "2021-12-03", 3, "Invoice # 3"),
    "d": ("P-D", "2021-12-04", 4, "Invoice # 4"),
    "e": ("P-E", "2021-12-05", 5, "Invoice # 5"),
}


def stored(*names):
    return [move(REC[n][0], REC[n][1], REC[n][2], REC[n][3], entry_no=10 * (i + 1)) for i, n in enumerate(names)]


def line(i, name, remaining="0", qty=None, file_name=FILE):
    part, day, q, comment = REC[name]
    y, m, d = day.split("-")
    return (file_name, i, part, "2", "1", "0", f"{int(m)}/{int(d)}/{y}", qty if qty is not None else str(q),
            remaining, "1.00", "1.00", "1.00", str(q), comment)


def export(*names, **kw):
    return [line(i + 1, n, **kw) for i, n in enumerate(names)]


@pytest.fixture
def make_store(spark, scratch_dir):
    def make(issues):
        root = write_tables(spark, os.path.join(scratch_dir, "tables"), parts=[(REC[n][0], n, None, None) for n in REC],
                            issues=issues)
        return InventoryStore(Inventory(spark, root), os.path.join(scratch_dir, "store"))
    return make


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LEDGER_EXPORTS_SCHEMA)


def appended(result):
    return [(r["part_id"], r["load_order"], r["entry_no"]) for r in
            result.appended.where(F.col("ledger") == "issues").orderBy("load_order").collect()]


def test_new_lines_are_appended_oldest_first(spark, make_store):
    store = make_store(stored("a", "b", "c"))
    result = load_ledger_exports(spark, store, lines_df(spark, export("e", "d", "c", "b", "a")))
    assert appended(result) == [("P-D", 1, 31), ("P-E", 2, 32)]
    assert store.issues.count() == 5
    again = load_ledger_exports(spark, store, lines_df(spark, export("e", "d", "c", "b", "a")))
    assert appended(again) == [] and store.issues.count() == 5


def test_remaining_quantity_is_not_compared_and_stored_rows_stay(spark, make_store):
    store = make_store(stored("a", "b", "c"))
    rows = export("e", "d") + [line(3, "c", remaining="9")] + [line(4, "b"), line(5, "a")]
    result = load_ledger_exports(spark, store, lines_df(spark, rows))
    assert [p for p, _, _ in appended(result)] == ["P-D", "P-E"]
    assert store.issues.where(F.col("part_id") == "P-C").first()["remaining_qty"] == 0


def test_first_match_wins(spark, make_store):
    store = make_store(stored("a", "b", "c"))
    result = load_ledger_exports(spark, store, lines_df(spark, export("e", "c", "d", "c", "b", "a")))
    assert [p for p, _, _ in appended(result)] == ["P-E"]


def test_nothing_new(spark, make_store):
    store = make_store(stored("a", "b", "c"))
    result = load_ledger_exports(spark, store, lines_df(spark, export("c", "b", "a")))
    assert appended(result) == [] and store.issues.count() == 3


def test_missing_anchor_is_an_error_and_changes_nothing(spark, make_store):
    store = make_store(stored("a", "b", "c"))
    result = load_ledger_exports(spark, store, lines_df(spark, export("e", "d")))
    status = [s for s in result.statuses if s.ledger == "issues"][0]
    assert status.error and appended(result) == [] and store.issues.count() == 3


def test_empty_ledger_takes_every_line(spark, make_store):
    store = make_store([])
    result = load_ledger_exports(spark, store, lines_df(spark, export("b", "a")))
    assert [(p, o) for p, o, _ in appended(result)] == [("P-A", 1), ("P-B", 2)]


@pytest.mark.parametrize("bad", ["3.7", ""])
def test_unparseable_new_line_blocks_the_ledger(spark, make_store, bad):
    store = make_store(stored("a", "b", "c"))
    rows = [line(1, "e"), line(2, "d", qty=bad), line(3, "c"), line(4, "b"), line(5, "a")]
    result = load_ledger_exports(spark, store, lines_df(spark, rows))
    assert appended(result) == [] and store.issues.count() == 3
    assert spark.read.parquet(store.path("quarantine")).where(F.col("line_no") == 2).count() == 1


def test_csv_folder_positions_and_archive(spark, make_store, scratch_dir):
    store = make_store(stored("a", "b", "c"))
    drop = os.path.join(scratch_dir, "drop")
    os.makedirs(drop)
    # A made-up export file, newest entry first.
    with open(os.path.join(drop, FILE), "w") as fh:
        fh.write("ID,Type,Status,Closes,TransactionDate,OriginalQty,RemainingQty,ActualCost,InventoryCost,"
                 "UnitPrice,CumulativeCost,Comment\n")
        for r in export("e", "d", "c", "b", "a"):
            fh.write(",".join(f'"{v}"' if "," in v else v for v in r[2:]) + "\n")
    archive = os.path.join(scratch_dir, "archive")
    result = ingest_export_folder(spark, store, drop, archive)
    got = result.appended.orderBy("load_order").select("part_id", "line_no", "load_order").collect()
    assert [tuple(r) for r in got] == [("P-D", 2, 1), ("P-E", 1, 2)]
    assert os.listdir(archive) == [FILE] and os.listdir(drop) == []


def test_bad_snapshot_keeps_the_previous_version(spark, make_store):
    store = make_store(stored("a"))
    spark.createDataFrame([stock("P-A", 5)], store.on_hand.schema).write.mode("overwrite").parquet(
        store.snapshot_path(1))
    fields = ["7", "0", "0"] + ["0"] * 15
    good = [("IC PARTS_ON_HAND 2022-01-14.csv", 1, "P-A", "2.5", *fields[1:])]
    bad = [("IC PARTS_ON_HAND 2022-01-15.csv", 1, "P-A", "x", *fields[1:])]
    result = replace_snapshot(spark, store, spark.createDataFrame(bad, ON_HAND_EXPORT_SCHEMA))
    assert result.error and store.on_hand.first()["on_hand_qty"] == 5
    result = replace_snapshot(spark, store, spark.createDataFrame(good, ON_HAND_EXPORT_SCHEMA))
    assert result.error is None and store.on_hand.first()["on_hand_qty"] == 2
    assert store.snapshot_versions() == [1, 20220114001]


def test_report_rerun_replaces_only_its_date(spark, sf001, scratch_dir):
    inv = Inventory(spark, sf001)
    out = os.path.join(scratch_dir, "report")
    first = export_report(spark, inv, out, "2022-01-14").count()
    export_report(spark, inv, out, "2022-01-07")
    again = export_report(spark, inv, out, "2022-01-14")
    assert again.count() == first
    dates = {r["run_date"] for r in spark.read.parquet(out).select(F.col("run_date").cast("string")).distinct()
             .collect()}
    assert dates == {"2022-01-14", "2022-01-07"}


def test_longer_export_of_the_same_name_appends_its_new_lines(spark, make_store):
    store = make_store(stored("a"))
    assert appended(load_ledger_exports(spark, store, lines_df(spark, export("b", "a")))) == [("P-B", 1, 11)]
    assert [p for p, *_ in appended(load_ledger_exports(spark, store, lines_df(spark, export("d", "c", "b", "a"))))] == ["P-C", "P-D"]
    assert store.issues.count() == 4


class Broken(Exception):
    """Stands for a lost machine."""


def broken(*_):
    raise Broken


def test_repeated_batch_appends_once(spark, make_store, monkeypatch):
    store = make_store(stored("a"))
    lines = lines_df(spark, export("b", "a"))
    with monkeypatch.context() as m:
        m.setattr(store, "publish", broken)
        with pytest.raises(Broken):
            load_ledger_exports(spark, store, lines, batch="x")
    assert store.issues.count() == 1
    for _ in range(2):
        assert [p for p, *_ in appended(load_ledger_exports(spark, store, lines, batch="x"))] == ["P-B"]
    assert store.issues.count() == 2


def test_older_snapshot_never_replaces_a_newer_one(spark, make_store):
    store = make_store(stored("a"))
    for day, quantity in (("14", "14"), ("07", "7")):
        lines = [(f"IC PARTS_ON_HAND 2022-01-{day}.csv", 1, "P-A", quantity, *["0"] * 17)]
        assert replace_snapshot(spark, store, spark.createDataFrame(lines, ON_HAND_EXPORT_SCHEMA)).error is None
    assert store.on_hand.first()["on_hand_qty"] == 14


def test_report_rerun_drops_sections_without_rows(spark, sf001, scratch_dir):
    inv = Inventory(spark, sf001)
    out = os.path.join(scratch_dir, "report")
    assert export_report(spark, inv, out, "2022-01-14").where("report_group = 'ACR'").count() > 0
    inv.__dict__["parts"] = inv.parts.where("vendor_id NOT LIKE 'ACR%'")
    assert export_report(spark, inv, out, "2022-01-14").where("report_group = 'ACR'").count() == 0
    inv.__dict__["parts"] = inv.parts.limit(0)
    assert export_report(spark, inv, out, "2022-01-14").count() == 0


def test_failed_report_leaves_the_old_one_readable(spark, sf001, scratch_dir, monkeypatch):
    inv, out = Inventory(spark, sf001), os.path.join(scratch_dir, "report")
    first = export_report(spark, inv, out, "2022-01-14")
    rows = first.count()
    assert {n for n in os.listdir(f"{out}/run_date=2022-01-14/edition=000001") if "=" in n} == {
        f"report_group={g}" for g in ("all", "RFD", "LSA", "ACR")}
    with monkeypatch.context() as m:
        failing = report_rows(inv).withColumn("quantity", F.raise_error(F.lit("lost")).cast("long"))
        m.setattr(refresh, "report_rows", lambda *_: failing)
        with pytest.raises(Exception, match="lost"):
            export_report(spark, inv, out, "2022-01-14")
    assert read_report(spark, out, "2022-01-14", failing.schema).count() == rows
    assert export_report(spark, inv, out, "2022-01-14").count() == rows == spark.read.parquet(out).count()


def test_loads_do_not_read_the_ledger_again(spark, make_store):
    store = make_store(stored("a"))
    load_ledger_exports(spark, store, lines_df(spark, export("b", "a")))
    store.start = Inventory(spark, "/no/such/folder")
    anchor = store.anchors().where("ledger = 'issues'").first()
    assert (anchor["rows"], anchor["entry_no"], anchor["part_id"], anchor["txn_date"].isoformat()) == (2, 11, "P-B", "2021-12-02")


def test_compaction_keeps_every_row_and_later_loads_go_on(spark, make_store, monkeypatch):
    rows = stored("a", "b") + [move("P-A", "2019-05-05", -7, None, entry_no=5), move("P-A", "2019-05-05", -7, None, entry_no=6)]
    store = make_store(rows)
    load_ledger_exports(spark, store, lines_df(spark, export("c", "b", "a")))
    history = sorted(map(tuple, appended_in_batch(store).collect()))
    before = sorted(map(repr, store.issues.collect()))
    with monkeypatch.context() as m:
        m.setattr(store, "publish", broken)
        with pytest.raises(Broken):
            store.compact()
    assert sorted(map(repr, store.issues.collect())) == before
    reader = store.issues
    for _ in range(2):
        store.compact()
        assert sorted(map(repr, store.issues.collect())) == before == sorted(map(repr, reader.collect()))
        assert sorted(map(tuple, appended_in_batch(store).collect())) == history
    of_2019 = store.ledger("issues", [2019]).select("part_id", F.input_file_name().alias("file"))
    assert of_2019.count() == 2 and of_2019.where("file LIKE '%txn_year=2019%'").count() == 2
    assert "txn_year" in of_2019._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("]")[0]
    result = load_ledger_exports(spark, store, lines_df(spark, export("e", "d", "c", "b", "a")))
    assert appended(result) == [("P-D", 1, 22), ("P-E", 2, 23)] and store.issues.count() == 7
    assert result.appended.agg(F.max("history_order")).first()[0] == 3


def test_quarantined_lines_are_kept_once(spark, make_store):
    store = make_store(stored("a", "b"))
    lines = lines_df(spark, [line(1, "e", qty="3.7"), line(2, "b"), line(3, "a")])
    for _ in range(2):
        load_ledger_exports(spark, store, lines)
    assert [(r["file_name"], r["line_no"]) for r in spark.read.parquet(store.path("quarantine")).collect()] == [(FILE, 1)]
