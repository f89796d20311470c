"""Sources, sinks, table operations and approximate figures against brute force."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.quality import rules_from_rows
from tests import fixtures
from gatehouse.operators import clean, diagnostics
from gatehouse.plans import jobs, retail
from gatehouse.sources import csv as csv_io
from gatehouse.sources.warehouse import Warehouse, repointed_view, view_text

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_csv_scan_infers_and_keeps_text(spark, workdir):
    # Made-up file drop: an integer column, a column with one non-number, padded text, null tokens.
    path = f"{workdir}/drop.csv"
    with open(path, "w") as f:
        f.write('id,amount,label,code\n1,10,"  a, b ",7\n2,NA,x,N/A\n3,abc,"say ""hi""",\n')
    df = csv_io.csv_scan(spark, path)
    assert [fld.dataType.simpleString() for fld in df.schema.fields] == ["bigint", "string", "string", "bigint"]
    rows = sorted(df.collect())
    assert rows[0]["label"] == "  a, b " and rows[1]["amount"] is None and rows[2]["label"] == 'say "hi"'
    assert rows[2]["code"] is None and rows[1]["code"] is None


def test_csv_round_trip_keeps_rows(spark, data_dir, workdir):
    lines = spark.read.parquet(f"{data_dir}/odd/order_lines.parquet")
    csv_io.csv_sink(lines, f"{workdir}/out")
    back = csv_io.csv_scan(spark, f"{workdir}/out", schema=lines.schema)
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_snapshot_and_drop(spark, data_dir, workdir):
    w = Warehouse(spark, workdir)
    customers = spark.read.parquet(f"{data_dir}/sf0.001/shop_customers.parquet")
    w.replace("backup", "customers", customers)
    assert w.read("backup", "customers").count() == customers.count()
    assert w.drop("backup", "customers") is True
    assert w.drop("backup", "customers") is False


def test_remap_and_restore(spark, data_dir):
    customers = spark.read.parquet(f"{data_dir}/sf0.001/shop_customers.parquet")
    with pytest.raises(KeyError):
        clean.remap_columns(customers, {"nope": "x"})
    spark.sql("CREATE OR REPLACE VIEW stg_probe AS SELECT 1 AS a")
    original = view_text(spark, "stg_probe")
    with repointed_view(spark, "stg_probe", "SELECT 2 AS b"):
        assert spark.table("stg_probe").columns == ["b"]
    assert view_text(spark, "stg_probe") == original and spark.table("stg_probe").columns == ["a"]
    renamed = jobs.remap_columns(spark, f"{data_dir}/sf0.001")
    assert renamed.columns == ["id", "region", "created_at", "tier"] and renamed.count() == customers.count()


def test_versions_switch_together(spark, workdir):
    w = Warehouse(spark, workdir)
    first = w.replace_versioned("marts", {"a": spark.range(3), "b": spark.range(5)})
    w.write_version("marts", w.new_version(), "a", spark.range(100))
    assert w.latest_commit("marts") == first
    assert w.read_current("marts", "a").count() == 3
    w.replace_versioned("marts", {"a": spark.range(7), "b": spark.range(9)})
    assert (w.read_current("marts", "a").count(), w.read_current("marts", "b").count()) == (7, 9)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approximate_counts_within_bounds(spark, data_dir, dataset):
    source = f"{data_dir}/{dataset}"
    approx = {r["product_category"]: r for r in jobs.approx_orders_by_category(spark, source).collect()}
    exact = {r["product_category"]: r for r in jobs.mart_revenue_by_category(spark, source).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(approx[k]["nb_orders_approx"] - e["nb_orders"]) <= 0.05 * e["nb_orders"]
        assert approx[k]["total_revenue"] == e["total_revenue"]
    orders = spark.read.parquet(f"{source}/order_headers.parquet").filter(F.col("order_date").isNotNull())
    truth = {
        r["order_date"]: (r["o"], r["c"])
        for r in orders.groupBy("order_date").agg(F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c")).collect()
    }
    got = {r["order_date"]: (r["n_orders"], r["customers_approx"]) for r in jobs.approx_daily_customers(spark, source).collect()}
    assert got.keys() == truth.keys()
    for day, (o, c) in truth.items():
        assert got[day][0] == o and abs(got[day][1] - c) <= 0.05 * c


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_quantiles_are_values_with_close_ranks(spark, data_dir, dataset):
    source = f"{data_dir}/{dataset}"
    totals = sorted(r[0] for r in jobs.mart_orders_summary(spark, source).select("total_amount").collect())
    n = len(totals)
    for r in jobs.approx_order_total_quantiles(spark, source).collect():
        lo, hi = bisect.bisect_left(totals, r["value"]) + 1, bisect.bisect_right(totals, r["value"])
        assert lo <= hi, "value must be one of the totals"
        target = r["q"] * n
        assert min(abs(rank - target) for rank in (lo, hi, min(max(round(target), lo), hi))) <= 0.01 * n


def test_quarantine_reasons_in_rule_order(spark):

    rules = [r for r in rules_from_rows(fixtures.rule_rows()) if r.table_name == "stg_order_items"]
    # Made-up lines: one breaks two blocking rules, one only the warn-only price rule.
    lines = spark.createDataFrame(
        [(1, None, 10, 0, 1.0), (2, 5, 10, 1, -5.0), (3, 5, 10, 2, 3.0)],
        "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price double",
    )
    marked = {r["item_id"]: r["reasons"] for r in diagnostics.mark_rule_breaks(lines, rules).collect()}
    assert marked == {1: ["line order_id never null", "quantity at least one"], 2: [], 3: []}
