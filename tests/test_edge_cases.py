"""Edge cases of demand, eligibility, service statistics and parsing, on
small tables built by each test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockcast.functions.columns import invoice_number, parse_rounded_quantity, parse_us_date
from stockcast.plans import forecast, reports
from tests.tables import move, stock, write_tables

PART = ("PRT-1", "PART ONE", "LSA001", "LIFE SAFETY")


def _folder(scratch_dir, name):
    return os.path.join(scratch_dir, name)


def test_cancelling_year_is_not_demand(spark, scratch_dir):
    root = write_tables(spark, _folder(scratch_dir, "t"), parts=[PART],
                        issues=[move("PRT-1", "2019-03-01", 5, entry_no=1)],
                        adjustments=[move("PRT-1", "2019-04-01", -5, "Cycle count", entry_no=1, txn_type=4)],
                        on_hand=[stock("PRT-1", 3)])
    assert forecast.stock_forecast(spark, root).count() == 0
    audit = {r["part_id"]: r["status"] for r in forecast.part_filter_audit(spark, root).collect()}
    assert audit == {"PRT-1": "inactive"}


def test_adjustments_only_part_in_flagship_not_in_issue_reports(spark, scratch_dir):
    root = write_tables(spark, _folder(scratch_dir, "t"), parts=[PART],
                        adjustments=[move("PRT-1", "2020-04-01", 4, "Cycle count", txn_type=4)],
                        on_hand=[stock("PRT-1", 3)])
    assert forecast.stock_forecast(spark, root).count() == 1
    assert reports.inventory_detail(spark, root).count() == 0
    assert reports.inventory_report(spark, root).count() == 0


def test_repeated_issue_counts_once_in_union_twice_in_issues(spark, scratch_dir):
    same = move("PRT-1", "2021-02-01", 3, entry_no=1)
    again = same[:-1] + (2,)
    other_cost = move("PRT-1", "2021-02-01", 3, entry_no=3, cost=2.0)
    root = write_tables(spark, _folder(scratch_dir, "t"), parts=[PART], issues=[same, again, other_cost],
                        on_hand=[stock("PRT-1", 1)])
    union = forecast.stock_forecast(spark, root).first()
    issues = forecast.stock_forecast_issues_only(spark, root).first()
    assert union["sale_2021"] == 6      # the repeat merges, the other cost stays
    assert issues["sale_2021"] == 9     # every stored row counts


def test_first_and_last_day_of_year_count_in_that_year(spark, scratch_dir):
    root = write_tables(spark, _folder(scratch_dir, "t"), parts=[PART],
                        issues=[move("PRT-1", "2018-01-01", 1, entry_no=1),
                                move("PRT-1", "2018-12-31", 2, entry_no=2),
                                move("PRT-1", "2016-12-31", 50, entry_no=3),
                                move("PRT-1", "2022-01-01", 70, entry_no=4)])
    r = forecast.demand_matrix(spark, root).first()
    assert (r["sale_2017"], r["sale_2018"], r["sale_2019"]) == (0, 3, 0)


def test_prefix_rule_ignores_case_but_only_at_the_start(spark, scratch_dir):
    parts = [("TST-1", "A", None, None), ("tst-1", "B", None, None), ("XTST-1", "C", None, None)]
    issues = [move(p[0], "2020-05-05", 2, entry_no=i) for i, p in enumerate(parts)]
    root = write_tables(spark, _folder(scratch_dir, "t"), parts=parts, issues=issues)
    assert [r["part_id"] for r in forecast.stock_forecast(spark, root).collect()] == ["XTST-1"]


def test_null_vendor_only_in_all_section_and_missing_snapshot_is_null(spark, scratch_dir):
    parts = [("PRT-1", "A", None, None), ("PRT-2", "B", "lsa007", "X"), ("PRT-3", "C", "RFD100", "Y")]
    issues = [move(p[0], "2020-05-05", 2, entry_no=i) for i, p in enumerate(parts)]
    root = write_tables(spark, _folder(scratch_dir, "t"), parts=parts, issues=issues,
                        on_hand=[stock("PRT-2", 10)])
    groups = sorted((r["report_group"], r["part_id"]) for r in reports.vendor_reports(spark, root).collect())
    assert groups == [("LSA", "PRT-2"), ("RFD", "PRT-3"), ("all", "PRT-1"), ("all", "PRT-2"), ("all", "PRT-3")]
    rows = {r["part_id"]: r for r in forecast.stock_forecast(spark, root).collect()}
    assert rows["PRT-1"]["quantity"] is None and rows["PRT-1"]["up_days_remaining"] is None
    assert rows["PRT-2"]["quantity"] == 10
    lsa = reports.inventory_report_vendor(spark, root, "LSA").collect()
    assert [r["part_id"] for r in lsa] == ["PRT-2"]
    assert reports.inventory_report_vendor(spark, root, "").count() == 3
    assert reports.inventory_report_vendor(spark, root, "L_A").count() == 0   # literal, not a wildcard


def test_no_receipts_leaves_receipt_columns_null(spark, scratch_dir):
    root = write_tables(spark, _folder(scratch_dir, "t"), parts=[PART],
                        issues=[move("PRT-1", "2020-05-05", 2)],
                        receipts=[move("PRT-1", "2019-05-05", 4, "PO # 1", entry_no=1, txn_type=1),
                                  move("PRT-1", "2019-06-05", -4, "PO # 1", entry_no=2, txn_type=1)])
    r = reports.inventory_detail(spark, root).first()
    assert r["avg_annual_receipt"] is None and r["num_rcpt_2019"] is None and r["rcpt_2019"] is None


def test_service_stats_population_variance_and_invoice_fan_out(spark, scratch_dir):
    issues = [move("PRT-1", "2020-01-01", 1, "Invoice # 500", entry_no=1),
              move("PRT-1", "2020-01-02", 3, "Invoice # 501", entry_no=2)]
    invoices_once = [("C1", "One", 500, None, 1.0), ("C2", "Two", 501, None, 1.0)]
    root = write_tables(spark, _folder(scratch_dir, "a"), parts=[PART], issues=issues, invoices=invoices_once)
    r = reports.service_stats(spark, root).first()
    assert (r["total_service"], r["avg_service_qty"], r["var_service"]) == (2, 2.0, 1.0)
    twice = invoices_once + [("C3", "Three", 500, None, 1.0)]
    root = write_tables(spark, _folder(scratch_dir, "b"), parts=[PART], issues=issues, invoices=twice)
    r = reports.service_stats(spark, root).first()
    assert (r["total_service"], r["avg_service_qty"], r["var_service"]) == (3, 1.6667, 0.89)
    assert (r["max_service"], r["min_service"]) == (3, 1)


@pytest.mark.parametrize("comment, number", [
    ("Invoice # 123 rush", 123), ("Shrinkage", 0), ("", 0), (None, None), ("Invoice # -5", None),
    ("Invoice #123456", 23456), ("Invoice # +77", 77), ("Factura nº 991", 991), ("Invoice #", 0),
])
def test_invoice_number(spark, comment, number):
    df = spark.createDataFrame([(comment,)], "comment string")
    assert df.select(invoice_number("comment").alias("n")).first()["n"] == number


@pytest.mark.parametrize("text, expected", [("2.5", 2), ("3.5", 4), ("7.0", 7), (" 12 ", 12), ("-0.5", 0),
                                            ("1e3", None), ("", None)])
def test_on_hand_rounds_half_to_even(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_rounded_quantity(F.col("t")).alias("q")).first()["q"] == expected


@pytest.mark.parametrize("text, iso", [("1/5/2021", "2021-01-05"), ("01/05/2021", "2021-01-05"),
                                       ("12/31/2021", "2021-12-31"), ("2/30/2021", None),
                                       ("2021-12-30", None), ("1/5/21", None)])
def test_us_dates(spark, text, iso):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_us_date(F.col("t")).alias("d")).first()["d"]
    assert (got.isoformat() if got else None) == iso


def test_run_sql_binds_parameters(spark, sf001):
    import datetime as dt
    from stockcast.plans.adhoc import run_sql
    total = run_sql(spark, sf001).agg(F.sum("issue_lines")).first()[0]
    one_day = run_sql(spark, sf001, "SELECT count(*) AS n FROM ic_issues WHERE txn_date = :d",
                      {"d": dt.date(2021, 3, 1)}).first()["n"]
    assert total > 0 and one_day >= 0
