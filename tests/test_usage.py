"""Part classes and pairs on small hand-made tables with the expected rows written out."""

from __future__ import annotations

import pytest

from stockcast.plans import usage
from tests.tables import move, stock, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(
        spark, str(tmp_path_factory.mktemp("usage")),
        parts=[(p, p, "V1", "Vendor") for p in "PQRST"],
        issues=[move("P", "2019-05-09", 7, "Invoice # 5", cost=70.0), move("P", "2020-05-09", 1, "Invoice # 5", cost=10.0),
                move("Q", "2021-12-31", 1, "Invoice # 5", cost=15.0), move("Q", "2022-01-01", 1, "Invoice # 6", cost=999.0),
                move("R", "2019-01-01", 2, "Invoice # 6", cost=5.0), move("S", "2019-01-01", -1, "Shop use", cost=3.0),
                move("T", "2022-01-01", 1, "Invoice # 0", cost=3.0), move("R", "2016-01-01", 2, None, cost=5.0)],
        receipts=[], on_hand=[stock("P", 5)])


def rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*order).collect()]


def test_the_part_that_crosses_a_limit_keeps_the_better_class(spark, root):
    assert rows(usage.abc_classes(spark, root), "rank") == [
        ("P", 1, 80.0, 0.8, "A"), ("Q", 2, 15.0, 0.95, "B"), ("R", 3, 5.0, 1.0, "C"), ("S", 4, -3.0, 1.0, "C")]
    assert [r[4] for r in rows(usage.abc_classes(spark, root, a=0.81, b=0.96), "rank")] == ["A", "A", "B", "C"]


def test_pairs_count_each_invoice_once(spark, root):
    assert rows(usage.parts_issued_together(spark, root), "part_a", "part_b") == [("P", "Q", 1, 1, 2), ("Q", "R", 1, 2, 1)]
