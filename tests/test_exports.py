"""Export analyses on small made-up exports, and the distributed consecutive
numbering used for load orders and line positions."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from stockcast.operators.incremental import consecutive_order
from stockcast.plans import loads
from tests.tables import write_tables
from tests.test_loads import FILE, REC, export, line, stored


def _root(spark, scratch_dir, issues, lines, on_hand=(), on_hand_export=()):
    return write_tables(spark, os.path.join(scratch_dir, "t"), parts=[(REC[n][0], n, None, None) for n in REC],
                        issues=issues, ledger_exports=lines, on_hand=on_hand, on_hand_export=on_hand_export)


def test_match_position_backdated_and_repeated_lines(spark, scratch_dir):
    rows = [line(1, "e"), line(2, "a"), line(3, "e"), line(4, "c"), line(5, "b"),
            line(6, "a", qty="x")]          # a malformed line below the overlap
    root = _root(spark, scratch_dir, stored("a", "b", "c"), rows)
    pos = {r["ledger"]: r for r in loads.anchor_match_position(spark, root).collect()}
    assert (pos["issues"]["match_line_no"], pos["issues"]["new_lines"]) == (4, 3)
    late = loads.backdated_export_lines(spark, root).collect()
    assert [(r["line_no"], r["days_late"]) for r in late] == [(2, 2)]     # a is dated before c
    rep = loads.export_repeated_lines(spark, root).collect()
    assert [r["line_nos"] for r in rep] == [[1, 3]]
    audit = loads.export_line_audit(spark, root).collect()
    assert [(r["line_no"], r["bad_fields"], r["position"]) for r in audit] == [(6, ["original_qty"], "old")]
    appended = loads.ledger_incremental_load(spark, root).orderBy("load_order").collect()
    assert [(r["line_no"], r["load_order"]) for r in appended] == [(3, 1), (2, 2), (1, 3)]


def test_invalid_new_line_is_reported_as_new(spark, scratch_dir):
    rows = [line(1, "e", qty="3.7"), line(2, "c"), line(3, "b")]
    root = _root(spark, scratch_dir, stored("a", "b", "c"), rows)
    audit = loads.export_line_audit(spark, root).collect()
    assert [(r["line_no"], r["position"]) for r in audit] == [(1, "new")]
    assert loads.ledger_incremental_load(spark, root).count() == 0


def test_latest_file_and_replay(spark, scratch_dir):
    old = [line(1, "c", file_name="IC ISSUES 2022-01-07.csv"), line(2, "b", file_name="IC ISSUES 2022-01-07.csv")]
    new = export("e", "d", "c")
    root = _root(spark, scratch_dir, stored("a", "b", "c"), old + new)
    latest = {r["target"]: r["file_name"] for r in loads.latest_export_file(spark, root).collect()}
    assert latest == {"issues": FILE}
    replay = loads.export_replay(spark, root).orderBy("load_order").collect()
    assert [(r["file_name"], r["part_id"], r["load_order"]) for r in replay] == [(FILE, "P-D", 1), (FILE, "P-E", 2)]


def test_snapshot_change_set(spark, scratch_dir):
    from tests.tables import stock
    fields = lambda q: (str(q), "0", "0") + ("0",) * 15
    exp = [("IC PARTS_ON_HAND 2022-01-14.csv", 1, "P-A", *fields(5)),
           ("IC PARTS_ON_HAND 2022-01-14.csv", 2, "P-B", *fields(9)),
           ("IC PARTS_ON_HAND 2022-01-14.csv", 3, "P-D", *fields(1))]
    root = _root(spark, scratch_dir, [], [], on_hand=[stock("P-A", 5), stock("P-B", 4), stock("P-C", 2)],
                 on_hand_export=exp)
    got = {r["part_id"]: (r["change"], r["old_quantity"], r["new_quantity"])
           for r in loads.snapshot_change_set(spark, root).collect()}
    assert got == {"P-B": ("changed", 4, 9), "P-C": ("removed", 2, None), "P-D": ("added", None, 1)}


def test_consecutive_order_splits_large_groups(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10 ** 12), 5000)
    rows = [("big", k) for k in keys] + [("small", k) for k in keys[:40]]
    df = spark.createDataFrame(rows, "g string, k bigint").repartition(7)
    out = consecutive_order(df, "g", -F.col("k"), "n", rows_per_bucket=300)
    got = {(r["g"], r["k"]): r["n"] for r in out.collect()}
    for g, ks in (("big", keys), ("small", keys[:40])):
        for n, k in enumerate(sorted(ks, reverse=True), start=1):
            assert got[(g, k)] == n
