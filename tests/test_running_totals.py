"""Running totals before any row has arrived, and over many batches."""

from __future__ import annotations

import pytest

from stockcast.sources.schemas import INVOICES_SCHEMA, LEDGER_SCHEMA
from stockcast.streaming import aggregates
from tests.tables import move


@pytest.mark.parametrize("files", [0, 1])
def test_empty_ledgers_have_no_totals(spark, tmp_path, files):
    source, invoices = str(tmp_path / "source"), spark.createDataFrame([], INVOICES_SCHEMA)
    (tmp_path / "source").mkdir()
    if files:
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(source)
    jobs = {
        "annual": (lambda *to: aggregates.start_annual_demand(spark, source, *to), aggregates.current_annual_demand),
        "service": (lambda *to: aggregates.start_service_stats(spark, source, invoices, *to), aggregates.current_service_stats),
        "forecast": (lambda *to: aggregates.start_stock_forecast(spark, source, source, *to), aggregates.current_yearly_demand),
    }
    for name, (start, current) in jobs.items():
        out = str(tmp_path / name)
        start(out, f"{out}-progress").awaitTermination()
        assert current(spark, out).count() == 0


def test_totals_are_folded_as_batches_arrive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(aggregates, "FOLD_AFTER", 2)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for n in range(5):
        rows = [move("P-A", "2021-01-01", 10 ** n), move(f"P-{n}", "2020-01-01", 1)]
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    aggregates.start_annual_demand(spark, source, out, f"{out}-progress").awaitTermination()
    totals = {(r["part_id"], r["year"]): (r["demand"], r["movements"]) for r in aggregates.current_annual_demand(spark, out).collect()}
    assert totals == {("P-A", 2021): (11111, 5), **{(f"P-{n}", 2020): (1, 1) for n in range(5)}}
    read = {f.split("/out/")[1].rpartition("/")[0] for f in aggregates._changes(spark, out, spark.read.parquet(f"{out}/totals/before=4").drop("batch_id").schema).inputFiles()}
    assert "totals/before=4" in read and spark.read.parquet(f"{out}/totals/before=4").count() == 5


def test_state_is_kept_on_disk(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    spark.createDataFrame([move("P-A", "2021-01-01", 5)] * 2, LEDGER_SCHEMA).write.parquet(source)
    query = aggregates.start_stock_forecast(spark, source, source, out, f"{out}-progress")
    query.awaitTermination()
    stores = [s for p in query.recentProgress for s in p["stateOperators"]]
    assert stores and all(any(m.startswith("rocksdb") for m in s["customMetrics"]) for s in stores)
    assert [r["sale_2021"] for r in aggregates.current_yearly_demand(spark, out).collect()] == [5]
    assert all(spark.conf.get(key, None) is None for key in aggregates.STATE_SETTINGS)
