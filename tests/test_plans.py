"""Plan properties: filters reach the Parquet scan, each ledger is scanned
once, no Python runs per row, and results do not depend on partitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stockcast.operators.service import issue_invoice_match
from stockcast.plans import forecast, reports
from stockcast.sources.schemas import INVOICES_SCHEMA, LEDGER_SCHEMA
from tests.compare import rows_of_spark
from tests.tables import move


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [forecast.stock_forecast, forecast.stock_forecast_issues_only,
                                 reports.inventory_detail, reports.vendor_reports, reports.service_stats])
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_pushes_the_year_window_and_scans_each_ledger_once(spark, sf001):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(forecast.stock_forecast(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scans = re.findall(r"FileScan parquet [^\n]*", plan)
    for ledger in ("ic_issues", "ic_adjustments"):
        mine = [s for s in scans if f"{ledger}.parquet" in s]
        assert len(mine) == 1, mine
        assert "GreaterThanOrEqual(txn_date,2017-01-01)" in mine[0]
        assert "LessThan(txn_date,2022-01-01)" in mine[0]
    parts = [s for s in scans if "ic_parts.parquet" in s][0]
    assert "vendor_name" not in parts          # only the columns the report needs


def test_results_ignore_partitioning(spark, sf001):
    base = sorted(rows_of_spark(forecast.stock_forecast(spark, sf001)), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(rows_of_spark(forecast.stock_forecast(spark, sf001)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_issues_without_a_number_are_spread_over_tasks(spark):
    """Without help from adaptive execution, neither NULL nor 0 gathers in one task."""
    issues = [move(f"P-{i}", "2021-01-01", 1, c, entry_no=i) for i in range(400) for c in (None, "Shop use", "Invoice # 7")]
    invoices = [("A", "a", 0, None, 1.0), ("B", "b", 0, None, 1.0), ("C", "c", 7, None, 1.0), ("D", "d", None, None, 1.0)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        matched = issue_invoice_match(spark.createDataFrame(issues, LEDGER_SCHEMA), spark.createDataFrame(invoices, INVOICES_SCHEMA))
        rows = matched.select("invoice_no", "customer_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for number, customers in ((None, {None}), (0, {"A", "B"})):
        mine = [r for r in rows if r["invoice_no"] == number]
        assert {r["customer_id"] for r in mine} == customers and len(mine) == 400 * len(customers)
        assert len({r["task"] for r in mine}) == 8
    assert [r["customer_id"] for r in rows if r["invoice_no"] == 7] == ["C"] * 400
