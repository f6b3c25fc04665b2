"""Purchasing jobs on small hand-made tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stockcast.plans import purchasing
from tests.tables import move, stock, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = write_tables(
        spark, str(tmp_path_factory.mktemp("purchasing")),
        parts=[("P", "pump", "V1", "Vendor"), ("Q", "valve", None, None)],
        issues=[move("P", "2021-05-09", 7), *[move("Q", f"{y}-03-01", 73) for y in range(2017, 2022)]],
        receipts=[move("P", "2018-01-05", 10, "PO # 7", 1, cost=50.0), move("P", "2018-06-05", 30, None, 2, cost=190.0),
                  move("P", "2020-02-01", 5, "PO# 7 backorder", 3, cost=33.0)],
        on_hand=[stock("P", 5), stock("Q", 2)])
    spark.createDataFrame([("Q", 50, 6), ("P", None, 1)], "part_id string, lead_days bigint, order_multiple bigint") \
        .write.parquet(f"{folder}/ic_reorder_terms.parquet")
    day = dt.date(2018, 1, 1)
    spark.createDataFrame([(7, "P", day, 16), (7, "Q", day, 1), (8, "P", day, 2)],
                          "po_no bigint, part_id string, order_date date, ordered_qty bigint") \
        .write.parquet(f"{folder}/ic_purchase_orders.parquet")
    return folder


def rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*order).collect()]


def test_order_quantity_is_whole_packs(spark, root):
    assert rows(purchasing.reorder_candidates(spark, root), "part_id") == [("Q", None, 2, 73.0, 50, 10.0, 12)]


def test_price_against_the_last_year_bought(spark, root):
    first, second = rows(purchasing.purchase_price_change(spark, root), "year")
    assert first == ("P", 2018, 40, 6.0, None, None, None)
    assert second[:6] == ("P", 2020, 5, 6.6, 2018, 6.0) and second[6] == pytest.approx(1.1)


def test_open_orders_count_every_citing_receipt(spark, root):
    day = dt.date(2018, 1, 1)
    assert rows(purchasing.open_purchase_orders(spark, root), "po_no", "part_id") == [
        (7, "P", "V1", day, 16, 15, 1, dt.date(2020, 2, 1)), (7, "Q", None, day, 1, 0, 1, None), (8, "P", "V1", day, 2, 0, 2, None)]


def test_stock_is_counted_back_from_the_snapshot(spark, root):
    found = rows(purchasing.stock_history(spark, root).where("part_id = 'P'").select("opening_qty", "closing_qty", "day"), "day")
    assert [r[:2] for r in found] == [(-33, -23), (-23, 7), (7, 12), (12, 5)]


def test_value_uses_the_latest_receipt(spark, root):
    found = rows(purchasing.stock_valuation(spark, root).where("level = 'vendor'").select("vendor_id", "unpriced", "stock_value"), "vendor_id")
    assert found == [(None, 1, None), ("V1", 0, 33.0)]


def test_months_share_the_bounds(spark, root):
    plan = purchasing.monthly_demand_plan(spark, root).where("part_id = 'Q' AND month_qty > 0")
    assert rows(plan, "month") == [("Q", 3, 365, 1.0, 73.0, 73.0)]


def test_lead_times_come_from_cited_orders(spark, root):
    assert rows(purchasing.receipt_lead_time(spark, root), "vendor_id") == [("V1", 0, 0, None, 2, 382.5, 761)]


def test_demand_lost_while_out_of_stock(spark, scratch_dir):
    """Out from 20 October to the year's end, which are 73 days, but for one on which the last units left."""
    issues = [move("P", "2021-10-19", 10), move("P", "2021-12-01", 20, entry_no=2)]
    folder = write_tables(spark, os.path.join(scratch_dir, "lost"), issues=issues, on_hand=[stock("P", -20), stock("Unmoved", 0)])
    found = rows(purchasing.lost_demand(spark, folder), "year")
    assert [r[:4] for r in found] == [("P", y, 0, 0) for y in range(2017, 2021)] + [("P", 2021, 72, 30)]
    assert found[4][4:] == pytest.approx((30 * 365 / 293, 30 * 72 / 293))
