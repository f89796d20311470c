"""Jobs over stored tables move each source's rows no more often than they need to."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from gatehouse.plans import incremental, jobs, retail
from gatehouse.sources.warehouse import Warehouse


def exchanges(result) -> int:
    return result._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_suite_summary_removes_repeats_once(spark, data_dir, monkeypatch):
    def again(*_):
        raise AssertionError("the sources are read and made distinct again")

    monkeypatch.setattr(retail, "source_inputs", again)
    totals = {r["suite"] for r in jobs.suite_summary(spark, f"{data_dir}/sf0.001").collect()}
    assert {"staging", "intermediate", "marts"} <= totals


def test_landed_rows_are_sorted_and_made_distinct_in_one_shuffle(spark):
    rows = spark.range(40).select(F.expr("id % 10").alias("item_id"), F.expr("timestamp_seconds(id % 10)").alias("loaded_at"))
    stored = incremental.distinct_by_time(rows)
    assert exchanges(stored) == 1
    assert [r["item_id"] for r in stored.collect()] == list(range(10))


def test_stored_tables_are_packed(spark, workdir):
    w = Warehouse(spark, f"{workdir}/wh")
    w.replace("raw", "t", spark.range(5))
    w.replace_versioned("marts", {"t": spark.range(5)})
    files = [f for f in glob.glob(f"{workdir}/wh/**/*.parquet", recursive=True) if "_commits" not in f]
    assert len(files) >= 2 and all(f.endswith(".zstd.parquet") for f in files)
