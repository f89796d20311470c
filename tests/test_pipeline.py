"""Gated-run scenarios on the hand-made fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gatehouse.plans.drills import schema_drift_drill
from gatehouse.operators.clean import ColumnNameCollision, normalize_columns
from gatehouse.plans.pipeline import Pipeline, latest_run_status
from gatehouse.sources.warehouse import MARTS
from tests import fixtures


def _pipeline(spark, folder, root):
    return Pipeline(spark, folder, root, retry_delay_seconds=0.0)


def _statuses(steps):
    return [(r["step_no"], r["step"], r["status"]) for r in steps.orderBy("step_no").collect()]


def _counts(results):
    row = results.agg(
        F.count_if(F.col("outcome") == "PASS"), F.count_if(F.col("outcome") == "FAIL"), F.count_if(F.col("outcome") == "WARN")
    ).first()
    return tuple(row)


def test_gate_blocks_on_null_product(spark, workdir):
    folder = fixtures.write_sources(spark, f"{workdir}/src")
    p = _pipeline(spark, folder, f"{workdir}/wh")
    steps = p.run()
    assert _statuses(steps) == [(1, "ingestion", "OK"), (2, "quality_gate", "FAILED"), (5, "run", "FAILED")]
    assert _counts(p.gate()) == (26, 1, 1)
    assert not p.warehouse.has_current(MARTS, "mart_orders_summary")


def test_marts_built_and_tests_advisory(spark, workdir):
    lines = [l for l in fixtures.LINES if l[0] != 8]
    folder = fixtures.write_sources(spark, f"{workdir}/src", lines=lines)
    p = _pipeline(spark, folder, f"{workdir}/wh")
    steps = p.run()
    assert _statuses(steps) == [
        (1, "ingestion", "OK"), (2, "quality_gate", "OK"), (3, "build", "OK"), (4, "tests", "FAILED"), (5, "run", "FAILED"),
    ]
    failed = {(r["table_name"], r["column_name"]) for r in p.test().filter("outcome = 'FAIL'").collect()}
    assert failed == {
        ("mart_orders_summary", "customer_country"),
        ("mart_orders_summary", "customer_segment"),
        ("mart_revenue_by_category", "product_category"),
    }


def test_clean_run_then_skip_ingest_and_history(spark, workdir):
    lines = [l for l in fixtures.LINES if l[0] not in (6, 8)]
    orders = [o for o in fixtures.ORDERS if o[0] != 104]
    folder = fixtures.write_sources(spark, f"{workdir}/src", lines=lines, orders=orders)
    p = _pipeline(spark, folder, f"{workdir}/wh")
    assert _statuses(p.run())[-1] == (5, "run", "OK")
    assert p.test().filter("outcome = 'FAIL'").count() == 0
    second = _statuses(p.run(skip_ingest=True))
    assert second[0] == (1, "ingestion", "SKIP") and second[-1] == (5, "run", "OK")
    latest = latest_run_status(p.history()).collect()
    assert [r["status"] for r in latest][0] == "SKIP"


def test_schema_drift_skips_customer_checks(spark, workdir):

    folder = fixtures.write_sources(spark, f"{workdir}/src")
    p = _pipeline(spark, folder, f"{workdir}/wh")
    p.ingest()
    results = schema_drift_drill(p)
    customers = [r for r in results.collect() if r["table_name"] == "stg_customers"]
    assert customers[0]["outcome"] == "FAIL" and customers[0]["value"] == 4.0
    assert all(r["skipped"] and r["outcome"] == "WARN" and r["value"] is None for r in customers[1:])
    assert spark.table(p.warehouse.view_name("stg_customers")).columns == ["customer_id", "country", "signup_date", "segment"]
    assert not p.warehouse.exists("backup", "customers_before_drift")


def test_bad_number_passes_gate_and_fails_build(spark, workdir):
    lines = [l for l in fixtures.LINES if l[0] not in (6, 8)]
    orders = [o for o in fixtures.ORDERS if o[0] != 104]
    folder = fixtures.write_sources(spark, f"{workdir}/src", lines=lines, orders=orders)
    p = _pipeline(spark, folder, f"{workdir}/wh")
    assert _statuses(p.run())[-1] == (5, "run", "OK")
    before = p.warehouse.latest_commit(MARTS)
    # A price written as text that is not a number: made up to break the typed build.
    bad = spark.read.parquet(f"{folder}/order_lines.parquet").withColumn(
        "unit_price", F.when(F.col("item_id") == 1, F.lit("abc")).otherwise(F.col("unit_price").cast("string"))
    )
    bad.write.mode("overwrite").parquet(f"{workdir}/src2/order_lines.parquet")
    for name in ("shop_customers", "shop_products", "order_headers", "check_rules"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{workdir}/src2/{name}.parquet")
    p2 = _pipeline(spark, f"{workdir}/src2", f"{workdir}/wh")
    steps = _statuses(p2.run())
    assert steps[1] == (2, "quality_gate", "OK")
    assert steps[2] == (3, "build", "FAILED")
    assert p2.warehouse.latest_commit(MARTS) == before
    assert p2.read_mart("mart_orders_summary").count() == 4


def test_normalize_columns_rejects_collisions(spark):

    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF(" Id", "ID ")
    with pytest.raises(ColumnNameCollision):
        normalize_columns(df)
    assert normalize_columns(spark.createDataFrame([(1,)], "x int").toDF(" Order ID ")).columns == ["order id"]
