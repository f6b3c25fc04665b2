"""Queries without equivalent SQL, checked against brute-force pandas
computations over the same sample tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from stockcast.plans import approx, audits, forecast
from tests.conftest import data_root

RECORD = ["part_id", "txn_type", "status", "closes", "txn_date", "original_qty", "remaining_qty", "actual_cost",
          "inventory_cost", "unit_price", "cumulative_cost", "comment"]
PREFIXES = ("tst", "lbl", "lrs", "brp", "cyl", "iss")


def _pd(root, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").df()


def _yearly_union(root):
    rows = pd.concat([_pd(root, "ic_issues")[RECORD], _pd(root, "ic_adjustments")[RECORD]])
    rows = rows.astype({"comment": object}).where(rows.notna(), None)
    rows = rows.drop_duplicates()
    rows["year"] = pd.to_datetime(rows["txn_date"]).dt.year
    return rows.groupby(["part_id", "year"])["original_qty"].sum()


def _half_up(x, places):
    q = 10 ** places
    return math.copysign(math.floor(abs(x) * q + 0.5) / q, x)


def _fit(ys, t_trend, t_mean):
    n = len(ys)
    sx, sx2 = n * (n + 1) // 2, n * (n + 1) * (2 * n + 1) // 6
    a = n * sx2 - sx * sx
    sy = sum(ys)
    b = n * sum(k * y for k, y in enumerate(ys, start=1)) - sx * sy
    c = n * sum(y * y for y in ys) - sy * sy
    slope = b / a
    intercept = (sy - slope * sx) / n
    sse = max(0.0, (a * c - b * b) / (n * a))
    se = math.sqrt(sse / (n - 2)) / math.sqrt(a / n)
    mean = _half_up(sy / n, 2)
    return {"slope": slope, "intercept": intercept,
            "r2": None if c == 0 else _half_up(1 - sse / (c / n), 4), "mean_annual": mean,
            "up_next": _half_up((n + 1) * (slope + t_trend * se) + intercept, 2),
            "low_next": _half_up((n + 1) * (slope - t_trend * se) + intercept, 2),
            "up_mean": _half_up(mean + t_mean * se, 2), "low_mean": _half_up(mean - t_mean * se, 2)}


def _eligible_parts(root):
    parts = _pd(root, "ic_parts")
    return parts[~parts["part_id"].str.lower().str.startswith(PREFIXES)]


def _compare_fit(ours, expected, cols):
    assert set(ours) == set(expected)
    off = 0
    for pid, e in expected.items():
        for c in cols:
            got, want = ours[pid][c], e[c]
            if want is None or got is None:
                assert got is None and want is None, (pid, c)
            elif not math.isclose(got, want, abs_tol=1e-9):
                assert abs(got - want) <= 0.0100001, (pid, c, got, want)
                off += 1
    assert off <= max(1, len(expected) // 1000)   # only ties of the last rounded digit


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_window(spark, folder):
    root = os.path.join(data_root(), folder)
    yearly = _yearly_union(root)
    expected = {}
    for pid in _eligible_parts(root)["part_id"]:
        ys = [int(yearly.get((pid, y), 0)) for y in range(2018, 2022)]
        if any(ys):
            expected[pid] = _fit(ys, 1.061, 1.886)
    ours = {r["part_id"]: r.asDict() for r in forecast.forecast_window(spark, root).collect()}
    _compare_fit(ours, expected, ["slope", "intercept", "r2", "mean_annual", "up_next", "low_next",
                                  "up_mean", "low_mean"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_backtest(spark, folder):
    root = os.path.join(data_root(), folder)
    yearly = _yearly_union(root)
    ours = {r["part_id"]: r for r in forecast.forecast_backtest(spark, root).collect()}
    count = 0
    for pid in _eligible_parts(root)["part_id"]:
        ys = [int(yearly.get((pid, y), 0)) for y in range(2017, 2021)]
        if not any(ys):
            assert pid not in ours
            continue
        count += 1
        f = _fit(ys, 1.061, 1.886)
        r = ours[pid]
        actual = int(yearly.get((pid, 2021), 0))
        assert r["actual_2021"] == actual
        assert r["inside"] == (r["low_next"] <= actual <= r["up_next"])
        want_miss = 0.0 if r["inside"] else (actual - r["low_next"] if actual < r["low_next"] else actual - r["up_next"])
        assert r["miss"] == pytest.approx(want_miss)
        assert abs(r["up_next"] - f["up_next"]) <= 0.0100001
    assert count == len(ours)


def test_vendor_demand_trend(spark, sf001):
    yearly = _yearly_union(sf001)
    parts = _eligible_parts(sf001)
    groups: dict = {}
    for pid, vid in zip(parts["part_id"], parts["vendor_id"]):
        ys = [int(yearly.get((pid, y), 0)) for y in range(2017, 2022)]
        if any(ys):
            key = None if vid is None or (isinstance(vid, float) and math.isnan(vid)) else vid
            g = groups.setdefault(key, [0, [0] * 5])
            g[0] += 1
            g[1] = [a + b for a, b in zip(g[1], ys)]
    ours = {r["vendor_id"]: r for r in forecast.vendor_demand_trend(spark, sf001).collect()}
    assert set(ours) == set(groups)
    for vid, (n, ys) in groups.items():
        r = ours[vid]
        f = _fit(ys, 0.978, 1.638)
        assert r["parts"] == n and [r[f"sale_{y}"] for y in range(2017, 2022)] == ys
        assert r["slope"] == pytest.approx(f["slope"]) and abs(r["up_annual"] - f["up_next"]) <= 0.0100001


def test_duplicate_ledger_rows(spark, sf001):
    ours = audits.duplicate_ledger_rows(spark, sf001).collect()
    iss = _pd(sf001, "ic_issues")
    adj = _pd(sf001, "ic_adjustments")
    def groups(df):
        df = df.astype({"comment": object}).where(df.notna(), None)
        return df.groupby(RECORD, dropna=False)["entry_no"].apply(lambda s: sorted(s))
    gi, ga = groups(iss), groups(adj)
    want_issues = {k: v for k, v in gi.items() if len(v) >= 2}
    both = set(gi.index) & set(ga.index)
    got_issues = [r for r in ours if r["ledger"] == "issues"]
    got_both = [r for r in ours if r["ledger"] == "issues+adjustments"]
    assert len(got_issues) == len(want_issues)
    assert sorted(len(r["entry_nos"]) for r in got_issues) == sorted(len(v) for v in want_issues.values())
    assert len(got_both) == len(both)
    assert all(r["copies"] == len(r["entry_nos"]) and r["entry_nos"] == sorted(r["entry_nos"]) for r in ours)


def test_approximations_within_allowance(spark, sf001):
    iss = _pd(sf001, "ic_issues")
    n_rows = len(iss)
    counts = iss.groupby("part_id").size().sort_values(ascending=False)
    top = approx.approx_top_issued_parts(spark, sf001).collect()
    c50 = counts.iloc[min(49, len(counts) - 1)]
    slack = 0.001 * n_rows
    assert len(top) == min(50, len(counts))
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    returned = {r["part_id"] for r in top}
    for r in top:
        assert counts[r["part_id"]] >= c50 - slack and abs(r["est_lines"] - counts[r["part_id"]]) <= slack
    assert all(p in returned for p, c in counts.items() if c > c50 + slack)

    q = {r["part_id"]: r for r in approx.approx_issue_quantiles(spark, sf001).collect()}
    for pid, s in iss.groupby("part_id")["original_qty"]:
        vals = sorted(s)
        n = len(vals)
        r = q[pid]
        assert r["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)

    ours = {r["part_id"]: r["customers"] for r in approx.approx_customers_per_part(spark, sf001).collect()}
    from stockcast.plans.invoices import issue_invoice_match
    from pyspark.sql import functions as F
    exact = {r["part_id"]: r["n"] for r in issue_invoice_match(spark, sf001).groupBy("part_id")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(ours) == set(exact)
    within5 = sum(1 for p, e in exact.items() if abs(ours[p] - e) <= 0.05 * e)
    assert within5 >= 0.95 * len(exact)
    assert all(abs(ours[p] - e) <= 0.15 * e for p, e in exact.items())
    assert all(ours[p] == 0 for p, e in exact.items() if e == 0)


def _py_int(text, bits=64):
    import re
    t = None if text is None else text.strip(" ")
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _py_money(text):
    import re
    t = None if text is None else text.strip(" ")
    return float(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def _py_date(text):
    import datetime as dt
    import re
    t = None if text is None else text.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_export_parse_matches_python_rules(spark, folder):
    from stockcast.plans.loads import ledger_export_parse
    root = os.path.join(data_root(), folder)
    lines = _pd(root, "ledger_exports").astype(object).where(lambda d: d.notna(), None)
    ours = {(r["file_name"], r["line_no"]): r for r in ledger_export_parse(spark, root).collect()}
    assert len(ours) == len(lines)
    for rec in lines.to_dict("records"):
        r = ours[(rec["file_name"], rec["line_no"])]
        want = {"txn_type": _py_int(rec["type"], 32), "status": _py_int(rec["status"], 32),
                "closes": _py_int(rec["closes"], 32), "txn_date": _py_date(rec["transaction_date"]),
                "original_qty": _py_int(rec["original_qty"]), "remaining_qty": _py_int(rec["remaining_qty"]),
                "actual_cost": _py_money(rec["actual_cost"]), "inventory_cost": _py_money(rec["inventory_cost"]),
                "unit_price": _py_money(rec["unit_price"]), "cumulative_cost": _py_money(rec["cumulative_cost"])}
        for k, v in want.items():
            assert r[k] == v, (rec, k, r[k], v)
        assert r["part_id"] == rec["id"] and r["comment"] == rec["comment"]
        assert r["valid"] == (rec["id"] is not None and all(v is not None for v in want.values()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_export_parse_matches_python_rules(spark, folder):
    import re
    from decimal import ROUND_HALF_EVEN, Decimal
    from stockcast.plans.loads import snapshot_export_parse
    from stockcast.sources.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_MONEY
    root = os.path.join(data_root(), folder)
    lines = _pd(root, "on_hand_export").astype(object).where(lambda d: d.notna(), None)
    ours = {(r["file_name"], r["line_no"]): r for r in snapshot_export_parse(spark, root).collect()}
    assert len(ours) == len(lines)
    for rec in lines.to_dict("records"):
        r = ours[(rec["file_name"], rec["line_no"])]
        t = None if rec["on_hand_qty"] is None else rec["on_hand_qty"].strip(" ")
        on_hand = (int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
                   if t is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None)
        want = {"on_hand_qty": on_hand}
        for c in SNAPSHOT_COLUMNS[2:]:
            want[c] = _py_money(rec[c]) if c in SNAPSHOT_MONEY else _py_int(rec[c])
        for k, v in want.items():
            assert r[k] == v, (rec, k, r[k], v)
        assert r["valid"] == (rec["id"] is not None and all(v is not None for v in want.values()))
