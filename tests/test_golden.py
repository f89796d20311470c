"""Hand-worked results on the small fixture: marts, dashboard figures, checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.enrich import orders_with_items
from gatehouse.operators.marts import summarize_order_pairs
from gatehouse.operators import dashboard, quality
from gatehouse.operators.marts import category_ranking
from gatehouse.plans import retail
from tests import fixtures


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    fixtures.write_sources(spark, folder)
    return retail.source_inputs(spark, folder)


def _d(x):
    return Decimal(x)


def test_order_mart(inputs):
    rows = {r["order_id"]: r for r in retail.order_mart(inputs).collect()}
    assert len(rows) == 5
    assert (rows[100]["nb_products"], rows[100]["total_amount"]) == (3, _d("91.50"))
    assert (rows[101]["nb_products"], rows[101]["total_amount"]) == (1, _d("-89.99"))
    assert (rows[102]["nb_products"], rows[102]["total_amount"]) == (1, _d("20.50"))
    assert (rows[103]["nb_products"], rows[103]["total_amount"]) == (0, _d("0.00"))
    assert (rows[104]["nb_products"], rows[104]["customer_country"]) == (1, None)


def test_order_mart_equals_join_then_group(inputs):

    orders_e, items_e = retail.enriched(inputs)
    direct = summarize_order_pairs(orders_with_items(orders_e, items_e))
    assert sorted(direct.collect()) == sorted(retail.order_mart(inputs).collect())


def test_category_mart_and_ranking(inputs):
    mart = retail.category_mart(inputs)
    got = {r["product_category"]: (r["nb_orders"], r["total_revenue"]) for r in mart.collect()}
    assert got == {
        "electronics": (2, _d("100.01")),
        "home": (1, _d("60.00")),
        "sports": (2, _d("52.00")),
        None: (2, _d("17.00")),
    }
    desc = [r["product_category"] for r in category_ranking(mart, "desc").collect()]
    asc = [r["product_category"] for r in category_ranking(mart, "asc").collect()]
    assert desc == ["electronics", "home", "sports", None]
    assert asc == [None, "sports", "home", "electronics"]


def test_dashboard_figures(inputs):
    rows = dashboard.dashboard_rows(retail.order_mart(inputs))
    kpi = dashboard.kpi_summary(rows).first()
    assert kpi["total_revenue"] == _d("29.01")
    assert kpi["nb_orders"] == 5
    assert kpi["avg_basket"] == pytest.approx(5.802)
    assert kpi["avg_lines"] == pytest.approx(1.2)
    assert kpi["nb_orders_with_country"] == 4
    daily = [(str(r[0]), r[1], r[2]) for r in dashboard.daily_revenue(rows).collect()]
    assert daily == [("2024-01-01", _d("1.51"), 2), ("2024-01-02", _d("20.50"), 1), ("2024-01-03", _d("7.00"), 2)]
    status = [(r["status"], r["count"]) for r in dashboard.status_distribution(rows).collect()]
    assert status == [("shipped", 3), ("cancelled", 1), ("pending", 1)]
    country = [(r["customer_country"], r["revenue"], r["nb_orders"]) for r in dashboard.revenue_by_country(rows).collect()]
    assert country == [("FR", _d("112.00"), 2), ("US", _d("0.00"), 1), ("DE", _d("-89.99"), 1)]
    segment = {r[0]: (r[1], r[2]) for r in dashboard.revenue_by_segment(rows).collect()}
    assert segment == {"enterprise": (_d("0.00"), 1), "retail": (_d("112.00"), 2), "vip": (_d("-89.99"), 1)}


def test_filters(inputs):
    mart = retail.order_mart(inputs)
    import datetime as dt

    assert dashboard.filter_date_range(mart, dt.date(2024, 1, 2), dt.date(2024, 1, 3)).count() == 3
    assert dashboard.filter_date_range(mart, dt.date(2024, 1, 2), None).count() == 5
    assert dashboard.filter_dimensions(mart, countries=[]).count() == 0
    assert dashboard.filter_dimensions(mart, countries=["FR"], statuses=["shipped"]).count() == 1
    assert dashboard.filter_dimensions(mart).count() == 5


def _column(spark, values):
    # Made-up single-column tables for the check scenarios.
    return spark.createDataFrame([(v,) for v in values], "c string")


def _rule(kind, **kw):
    return quality.Rule(suite="t", table_name="t", check_no=1, kind=kind, name=kind, **kw)


def _value(spark, df, rule):
    return quality.single_check(spark, df, rule).first()


def test_three_ways_to_count(spark):
    df = _column(spark, ["a", "a", "a", "b", None, None])
    assert _value(spark, df, _rule("missing_count", column_name="c"))["value"] == 2
    assert _value(spark, df, _rule("duplicate_count", column_name="c"))["value"] == 2
    assert quality.test_unique(df, "c").count() == 1
    assert _value(spark, df, _rule("invalid_count", column_name="c", allowed_values=("b",)))["value"] == 3
    assert quality.test_accepted_values(df, "c", ["b"]).count() == 1
    assert [r["value"] for r in quality.invalid_value_sample(df, "c", ["b"]).collect()] == ["a"]


def test_min_ignores_text(spark):
    r = _value(spark, _column(spark, ["10", "9", "abc", "NaN", "1d"]), _rule("min", column_name="c", fail_below=1.0))
    assert (r["value"], r["outcome"]) == (9.0, "PASS")
    r = _value(spark, _column(spark, ["abc", None]), _rule("min", column_name="c", fail_below=1.0))
    assert (r["value"], r["outcome"]) == (None, "WARN")
    r = _value(spark, _column(spark, ["1", "0.5"]), _rule("min", column_name="c", fail_below=1.0, warn_below=2.0))
    assert r["outcome"] == "FAIL"
    r = _value(spark, _column(spark, ["1"]), _rule("min", column_name="c", fail_below=1.0, warn_below=2.0))
    assert r["outcome"] == "WARN"


def test_empty_table(spark):
    df = _column(spark, [])
    assert quality.check_schema(df, ["c"])[2] == "PASS"
    assert _value(spark, df, _rule("missing_count", column_name="c"))["outcome"] == "PASS"
    assert _value(spark, df, _rule("duplicate_count", column_name="c"))["outcome"] == "PASS"
    assert _value(spark, df, _rule("invalid_count", column_name="c", allowed_values=("x",)))["outcome"] == "PASS"
    assert _value(spark, df, _rule("row_count"))["outcome"] == "FAIL"
    assert _value(spark, df, _rule("min", column_name="c", fail_below=0.0))["outcome"] == "WARN"


def test_comparisons_and_bad_rules(spark):
    df = _column(spark, ["x", "y"])
    for op, n, expected in [("=", 2, "PASS"), ("!=", 2, "FAIL"), ("<", 3, "PASS"), ("<=", 1, "FAIL"), (">", 1, "PASS"), (">=", 3, "FAIL")]:
        assert _value(spark, df, _rule("row_count", op=op, threshold=float(n)))["outcome"] == expected
    assert _value(spark, df, _rule("row_count_between", lo=1, hi=2))["outcome"] == "PASS"
    assert _value(spark, df, _rule("row_count_between", lo=3, hi=None))["outcome"] == "FAIL"
    with pytest.raises(quality.RuleError):
        _rule("row_count", op="==")
    with pytest.raises(quality.RuleError):
        _rule("invalid_count", column_name="c", allowed_values=())
    r = _value(spark, df, _rule("missing_count", column_name="absent"))
    assert (r["value"], r["outcome"]) == (None, "FAIL")


def test_schema_check_is_case_sensitive(spark):
    df = _column(spark, ["x"])
    missing, value, outcome = quality.check_schema(df, ["c", "C"])
    assert (missing, value, outcome) == (["C"], 1.0, "FAIL")
    assert quality.check_schema(None, ["a", "b"])[:2] == (["a", "b"], 2.0)


def test_suite_fuses_checks_into_one_scan(spark, workdir):
    spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "k bigint, v string").write.parquet(f"{workdir}/t")
    df = spark.read.parquet(f"{workdir}/t")
    rules = [
        quality.Rule("s", "t", 1, "row_count", "rows"),
        quality.Rule("s", "t", 2, "missing_count", "v present", column_name="v"),
        quality.Rule("s", "t", 3, "duplicate_count", "k unique", column_name="k"),
        quality.Rule("s", "t", 4, "invalid_count", "v allowed", column_name="v", allowed_values=("a",)),
        quality.Rule("s", "t", 5, "min", "k min", column_name="k", fail_below=0.0),
    ]
    results = quality.run_suite(spark, {"t": df}, rules)
    got = [(r["check_no"], r["value"], r["outcome"]) for r in results.collect()]
    assert got == [(1, 3.0, "PASS"), (2, 1.0, "FAIL"), (3, 1.0, "FAIL"), (4, 1.0, "FAIL"), (5, 1.0, "PASS")]
    plan = results._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary(spark):
    results = spark.createDataFrame(
        [("a", "PASS", False), ("a", "WARN", True), ("b", "FAIL", False)], "suite string, outcome string, skipped boolean"
    )
    rows = {r["suite"]: r for r in quality.suite_summary(results).collect()}
    assert (rows["a"]["n_pass"], rows["a"]["n_warn"], rows["a"]["n_skipped"], rows["a"]["verdict"]) == (1, 1, 1, "PASS")
    assert rows["b"]["verdict"] == "FAIL"
    assert (rows["all"]["n_fail"], rows["all"]["verdict"]) == (1, "FAIL")


def test_damaged_rule_rows_do_not_stop_a_suite(spark):
    # Made-up damaged rule rows: no column, no allowed list, no threshold, unknown comparison.
    rows = [
        dict(suite="s", table_name="t", check_no=1, kind="min", name="no column", fail_below=1.0),
        dict(suite="s", table_name="t", check_no=2, kind="invalid_count", name="no list", column_name="c"),
        dict(suite="s", table_name="t", check_no=3, kind="missing_count", name="no threshold", column_name="c", op="="),
        dict(suite="s", table_name="t", check_no=4, kind="row_count", name="odd comparison", op="=="),
    ]
    rules = quality.rules_from_rows(rows)
    df = _column(spark, ["a", None])
    got = {r["check_no"]: (r["value"], r["outcome"]) for r in quality.run_suite(spark, {"t": df}, rules).collect()}
    assert got == {1: (None, "FAIL"), 2: (1.0, "FAIL"), 3: (1.0, "FAIL"), 4: (None, "FAIL")}
    tests = quality.rules_from_rows([dict(suite="m", table_name="t", check_no=1, kind="accepted_values", name="x", column_name="c")])
    assert quality.run_tests(spark, {"t": df}, tests).first()["failures"] == 1
    with pytest.raises(quality.RuleError):
        quality.Rule("s", "t", 1, "min", "strict rules still refuse")
