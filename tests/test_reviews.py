"""Stock and demand reviews on hand-made rows."""

from __future__ import annotations

import os

import pytest

from stockcast.plans import reviews
from tests.tables import move, stock, write_tables
from tests.test_loads import FILE


@pytest.fixture
def tables(spark, scratch_dir):
    issues = [move("P-A", f"2021-03-{d:02}", q, "Invoice # 7", entry_no=i) for i, (d, q) in enumerate([(1, 2), (11, 2), (22, 5)], 1)]
    issues += [move("P-Y", f"{2017 + i}-06-01", q, "Shop use", entry_no=10 + i) for i, q in enumerate([12, 15, 11, 19, 23])]
    receipts = [move("P-A", "2019-01-01", 8, "", 1, cost=16.0), move("P-A", "2021-01-01", 6, "", 2, cost=18.0), move("P-A", "2021-01-01", 4, "", 3, cost=12.0)]
    line = (FILE, 1, "P-Y", "2", "1", "0", "1/2/2022", "12", "0", "1", "1", "1", "1", "Shop use")
    anchor = (FILE, 2, "P-Y", "2", "1", "0", "6/1/2021", "23", "0", "1", "1", "1", "1", "Shop use")
    return write_tables(
        spark, os.path.join(scratch_dir, "tables"), parts=[(p, p, None, None) for p in ("P-A", "P-Y")], issues=issues, receipts=receipts,
        on_hand=[stock("P-A", 12), stock("P-N", 3), stock("P-Y", 20)], invoices=[("C1", "One", 7, None, 1.0), ("C1", "Uno", 7, None, 1.0)],
        ledger_exports=[line, anchor], on_hand_export=[("IC PARTS_ON_HAND 2022-01-14.csv", 1, "P-Y", "15", *["0"] * 17)])


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_stock_dates_from_the_last_receipts(spark, tables):
    assert rows(reviews.stock_ageing(spark, tables)) == [
        ("P-A", 2019, 2, 4.0), ("P-A", 2021, 10, 30.0), ("P-N", None, 3, None), ("P-Y", None, 20, None)]


def test_changes_that_no_movement_explains(spark, tables):
    assert rows(reviews.unexplained_stock_change(spark, tables)) == [
        ("P-A", 12, 0, 0, 0, None, -12), ("P-N", 3, 0, 0, 0, None, -3), ("P-Y", 20, 0, 12, 0, 15, 7)]


def test_repeat_orders_count_an_issue_once_per_customer(spark, tables):
    (row,) = reviews.repeat_orders_due(spark, tables).collect()
    assert (row["customer_id"], row["part_id"], row["order_days"], row["interval_days"], row["avg_qty"]) == ("C1", "P-A", 3, 10.5, 3.0)
    assert row["next_due"].isoformat() == "2021-04-02" and row["days_late"] == 60


def test_method_that_came_closest(spark, tables):
    row = reviews.forecast_method_choice(spark, tables).where("part_id = 'P-Y'").first()
    assert [round(row[f"{m}_error"], 3) for m in reviews.METHODS] == [5.917, 7.542, 8.25, 6.0]
    assert (row["method"], row["forecast_2022"]) == ("trend", 23.8)
