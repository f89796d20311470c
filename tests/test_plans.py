"""Physical plans: filters reach the scan, month partitions are pruned, no Python runs per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gatehouse.operators import dashboard
from gatehouse.plans import jobs


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_marts_run_without_python(spark, data_dir):
    for job in (jobs.mart_orders_summary, jobs.mart_revenue_by_category, jobs.staging_gate, jobs.order_detail):
        plan = _final_plan(job(spark, f"{data_dir}/sf0.001"))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_date_filter_prunes_month_partitions(spark, data_dir, workdir):
    mart = jobs.mart_orders_summary(spark, f"{data_dir}/sf0.001").withColumn("order_month", F.trunc("order_date", "month"))
    mart.write.partitionBy("order_month").parquet(f"{workdir}/mart")
    stored = spark.read.parquet(f"{workdir}/mart")
    rows = dashboard.filter_date_range(stored, dt.date(2024, 3, 5), dt.date(2024, 4, 20))
    plan = _final_plan(rows)
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert "PushedFilters: [IsNotNull(order_date)" in plan
    expected = mart.filter(F.col("order_date").between(dt.date(2024, 3, 5), dt.date(2024, 4, 20))).count()
    assert rows.count() == expected


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _final_plan(jobs.top_products_by_revenue(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<item_id:bigint,order_id:bigint,product_id:bigint,quantity:int,unit_price:double,loaded_at" in plan
    plan = _final_plan(jobs.approx_daily_customers(spark, f"{data_dir}/sf0.001"))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all("store_id" not in x and "status" not in x and "loaded_at" not in x for x in schemas)
