"""The rule suites against a row-by-row pandas evaluation of the same rules."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from gatehouse.plans import expected_sql as sql
from gatehouse.plans import jobs

STAGING_SOURCES = {
    "stg_customers": "shop_customers",
    "stg_products": "shop_products",
    "stg_orders": "order_headers",
    "stg_order_items": "order_lines",
}


def _frames(source: str) -> dict[str, pd.DataFrame]:
    con = duckdb.connect()
    for name in ("shop_customers", "shop_products", "order_headers", "order_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    out = {stg: con.execute(f"SELECT DISTINCT * FROM {src}").df() for stg, src in STAGING_SOURCES.items()}
    out["int_orders_enriched"] = con.execute(sql.ORDERS_ENRICHED).df()
    out["int_order_items_enriched"] = con.execute(sql.ORDER_ITEMS_ENRICHED).df()
    out["mart_orders_summary"] = con.execute(sql.ORDER_SUMMARY).df()
    out["mart_revenue_by_category"] = con.execute(sql.REVENUE_BY_CATEGORY).df()
    return out


def _compare(op, value, n):
    return {"=": value == n, "!=": value != n, "<": value < n, "<=": value <= n, ">": value > n, ">=": value >= n}[op]


def _none(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    return x


def evaluate(rules: pd.DataFrame, tables: dict[str, pd.DataFrame]) -> dict[tuple[str, int], tuple]:
    """(value, outcome, skipped) per rule, evaluated row by row."""
    out = {}
    for table, group in rules.groupby("table_name"):
        df = tables[table]
        failed_schema = False
        for r in group.sort_values("check_no").itertuples():
            key = (table, r.check_no)
            col = _none(r.column_name)
            if r.kind == "schema":
                required = list(r.required_columns) if _none(r.required_columns) is not None else []
                missing = [c for c in required if c not in df.columns]
                out[key] = (float(len(missing)), "FAIL" if missing else "PASS", False)
                failed_schema = failed_schema or bool(missing)
                continue
            if failed_schema:
                out[key] = (None, "WARN", True)
                continue
            if r.kind in ("missing_count", "duplicate_count", "invalid_count", "min") and (col is None or col not in df.columns):
                out[key] = (None, "FAIL", False)
                continue
            if r.kind in ("row_count", "row_count_between"):
                value = float(len(df))
            elif r.kind == "missing_count":
                value = float(df[col].isna().sum())
            elif r.kind == "duplicate_count":
                counts = df[col].value_counts(dropna=False)
                value = float((counts > 1).sum())
            elif r.kind == "invalid_count":
                allowed = set(r.allowed_values) if _none(r.allowed_values) is not None else set()
                value = float(sum(1 for v in df[col] if _none(v) is not None and str(v) not in allowed))
            else:
                nums = [float(v) for v in df[col] if _none(v) is not None and math.isfinite(float(v))]
                value = min(nums) if nums else None
            if r.kind == "min":
                fb, wb = _none(r.fail_below), _none(r.warn_below)
                if value is None:
                    outcome = "WARN"
                elif fb is not None and value < fb:
                    outcome = "FAIL"
                elif wb is not None and value < wb:
                    outcome = "WARN"
                else:
                    outcome = "PASS"
            elif r.kind == "row_count_between":
                lo, hi = _none(r.lo), _none(r.hi)
                ok = (lo is None or value >= lo) and (hi is None or value <= hi)
                outcome = "PASS" if ok else "FAIL"
            else:
                default = ">" if r.kind == "row_count" else "="
                op = _none(r.op) or default
                n = _none(r.threshold)
                outcome = "PASS" if _compare(op, value, 0.0 if n is None else n) else "FAIL"
            out[key] = (value, outcome, False)
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_suites_match_bruteforce(spark, data_dir, dataset):
    source = f"{data_dir}/{dataset}"
    rules = duckdb.connect().execute(f"SELECT * FROM read_parquet('{source}/check_rules.parquet')").df()
    rules = rules[rules["suite"].isin(["staging", "intermediate", "marts"])]
    expected = evaluate(rules, _frames(source))
    results = (
        jobs.staging_gate(spark, source)
        .unionByName(jobs.suite_intermediate(spark, source))
        .unionByName(jobs.suite_marts(spark, source))
    )
    got = {(r["table_name"], r["check_no"]): (r["value"], r["outcome"], r["skipped"]) for r in results.collect()}
    assert got.keys() == expected.keys()
    for key, (value, outcome, skipped) in expected.items():
        g = got[key]
        assert (g[1], g[2]) == (outcome, skipped), key
        if value is None:
            assert g[0] is None, key
        else:
            assert g[0] == pytest.approx(value), key


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_mart_tests_match_bruteforce(spark, data_dir, dataset):
    source = f"{data_dir}/{dataset}"
    rules = duckdb.connect().execute(f"SELECT * FROM read_parquet('{source}/check_rules.parquet')").df()
    rules = rules[rules["suite"] == "mart_tests"]
    tables = _frames(source)
    expected = {}
    for r in rules.itertuples():
        df, col = tables[r.table_name], _none(r.column_name)
        if col is None or col not in df.columns:
            expected[(r.table_name, r.check_no)] = (None, "FAIL")
            continue
        values = [_none(v) for v in df[col]]
        if r.kind == "not_null":
            failures = sum(1 for v in values if v is None)
        elif r.kind == "unique":
            counts = pd.Series([v for v in values if v is not None]).value_counts()
            failures = int((counts > 1).sum())
        else:
            allowed = set(r.allowed_values) if _none(r.allowed_values) is not None else set()
            failures = len({str(v) for v in values if v is not None and str(v) not in allowed})
        expected[(r.table_name, r.check_no)] = (failures, "PASS" if failures == 0 else "FAIL")
    got = {(r["table_name"], r["check_no"]): (r["failures"], r["outcome"]) for r in jobs.mart_test_run(spark, source).collect()}
    assert got == expected
