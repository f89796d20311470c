"""Incremental and streaming jobs: day-by-day runs, replays and restarts equal one batch pass."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.clean import drop_duplicate_rows, stringify_columns
from gatehouse.operators.quality import Rule, explained_suite
from gatehouse.plans import incremental, retail
from gatehouse.sources.warehouse import Warehouse
from tests import fixtures

T = dt.datetime
D = dt.date

# Made-up order drops over four days, with an exact repeat, a re-sent
# correction with a later landing time, a same-time tie and a null key.
ORDERS = [
    (1, 1, 1, D(2024, 1, 1), "pending", T(2024, 1, 1, 9)),
    (1, 1, 1, D(2024, 1, 1), "pending", T(2024, 1, 1, 9)),
    (2, 2, 2, D(2024, 1, 1), "pending", T(2024, 1, 1, 10)),
    (1, 1, 1, D(2024, 1, 1), "shipped", T(2024, 1, 3, 8)),
    (3, 9, 1, D(2024, 1, 2), "shipped", T(2024, 1, 2, 9)),
    (3, 9, 1, D(2024, 1, 2), "cancelled", T(2024, 1, 2, 9)),
    (None, 1, 1, D(2024, 1, 2), "shipped", T(2024, 1, 2, 11)),
    (4, 3, None, None, None, T(2024, 1, 4, 9)),
]
LINES = [
    (10, 1, 10, 2, 20.0, T(2024, 1, 1, 9)),
    (10, 1, 10, 2, 20.0, T(2024, 1, 1, 9)),
    (11, 1, 11, 1, 5.5, T(2024, 1, 1, 9)),
    (12, 2, 12, 1, -99.99, T(2024, 1, 2, 9)),
    (11, 1, 11, 3, 5.5, T(2024, 1, 3, 9)),
    (13, 3, None, 1, 7.0, T(2024, 1, 3, 9)),
    (14, 99, 12, 1, 200.0, T(2024, 1, 4, 9)),
    (15, 2, 10, None, 1.0, T(2024, 1, 4, 10)),
]


def _sources(spark, workdir):
    return fixtures.write_sources(spark, f"{workdir}/src", orders=ORDERS, lines=LINES)


def _grow(spark, workdir, name):
    """Sources whose landed rows arrive in three steps: three days, later the same day, and the rest."""
    cuts = [T(2024, 1, 3, 8), T(2024, 1, 3, 9), T(2025, 1, 1)]
    for cut in cuts:
        # A later drop replaces the files; every step adds rows to those before.
        yield fixtures.write_sources(
            spark, f"{workdir}/{name}", orders=[r for r in ORDERS if r[5] <= cut], lines=[r for r in LINES if r[5] <= cut]
        )


@pytest.mark.parametrize("name", ["orders_upsert_latest", "lines_upsert_latest", "incremental_line_load", "incremental_order_mart", "incremental_category_mart"])
def test_rows_landing_after_a_run_are_taken_in(spark, workdir, name):
    job = getattr(incremental, name)
    for folder in _grow(spark, workdir, "grown"):
        grown = job(spark, folder)
    fresh = _sources(spark, f"{workdir}/fresh")
    assert sorted(grown.collect(), key=str) == sorted(job(spark, fresh).collect(), key=str)


def test_upsert_keeps_the_latest_version(spark, workdir):
    result = {r["order_id"]: r["status"] for r in incremental.orders_upsert_latest(spark, _sources(spark, workdir)).collect()}
    assert result == {1: "shipped", 2: "pending", 3: "cancelled", 4: None}


def test_log_takes_new_rows_of_a_stored_instant(spark, workdir):
    lines = spark.createDataFrame(LINES, fixtures.LINE_SCHEMA)
    first = lines.where("item_id not in (11, 12, 13, 14, 15)")
    log = incremental.LandingLog(Warehouse(spark, f"{workdir}/wh"), "lines")
    assert log.append_new(first) and not log.append_new(first)
    assert log.append_new(lines)
    restarted = incremental.LandingLog(Warehouse(spark, f"{workdir}/wh"), "lines")
    assert not restarted.append_new(lines)
    assert sorted(restarted.read().collect(), key=str) == sorted(drop_duplicate_rows(lines).collect(), key=str)


def test_incremental_marts_equal_batch_marts(spark, workdir):
    folder = _sources(spark, workdir)
    inputs = retail.source_inputs(spark, folder)
    assert sorted(incremental.incremental_order_mart(spark, folder).collect(), key=str) == sorted(retail.order_mart(inputs).collect(), key=str)
    assert sorted(incremental.incremental_category_mart(spark, folder).collect(), key=str) == sorted(retail.category_mart(inputs).collect(), key=str)


def test_order_mart_run_rewrites_only_touched_months(spark, workdir):
    # Made-up drops: a January order, a February order, then a late line for the January order.
    orders = [
        (1, 1, 1, D(2024, 1, 10), "shipped", T(2024, 1, 10, 9)),
        (2, 2, 1, D(2024, 2, 2), "shipped", T(2024, 2, 2, 9)),
    ]
    lines = [
        (10, 1, 10, 1, 20.0, T(2024, 1, 10, 9)),
        (11, 2, 11, 2, 5.5, T(2024, 2, 2, 9)),
        (12, 1, 12, 1, 7.0, T(2024, 2, 3, 9)),
    ]
    folder = fixtures.write_sources(spark, f"{workdir}/src", orders=orders, lines=lines)
    inputs = retail.source_inputs(spark, folder)
    o = spark.read.parquet(f"{folder}/order_headers.parquet")
    l = spark.read.parquet(f"{folder}/order_lines.parquet")
    mart = incremental.IncrementalOrderMart(Warehouse(spark, f"{workdir}/wh"), inputs.customers, inputs.products)
    files = []
    for day in (T(2024, 1, 11), T(2024, 2, 3), T(2024, 2, 4)):
        mart.run(o.where(F.col("loaded_at") < F.lit(day)), l.where(F.col("loaded_at") < F.lit(day)))
        files.append({month: {f for f in mart.table.read().inputFiles() if f"={month}/" in f} for month in (202401, 202402)})
    # The late line rewrote January and left the February files alone.
    assert files[1][202402] == files[2][202402] != set() and files[1][202401] != files[2][202401]
    totals = {r["order_id"]: (r["nb_products"], str(r["total_amount"])) for r in mart.current().collect()}
    assert totals == {1: (2, "27.00"), 2: (1, "11.00")}


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_stopped_upsert_is_finished_by_the_next_run(spark, workdir, monkeypatch, stop_at):
    # Stop once before the new partitions are in place, once before that is noted.
    orders = spark.createDataFrame(ORDERS, fixtures.ORDER_SCHEMA)
    target = lambda: incremental.UpsertLatest(Warehouse(spark, f"{workdir}/wh"), "orders", "order_id", ["status", "store_id", "customer_id", "order_date"], range_size=2)
    target().run(orders.where(F.col("loaded_at") < F.lit(T(2024, 1, 3))))

    def stopped(*_):
        raise RuntimeError("driver lost")

    with monkeypatch.context() as m:
        m.setattr(*((incremental.PartitionedTable, "_put_in_place") if stop_at == 1 else (incremental.VersionedState, "commit_written")), stopped)
        with pytest.raises(RuntimeError, match="driver lost"):
            target().run(orders)
    expected = {1: "shipped", 2: "pending", 3: "cancelled", 4: None}
    assert {r["order_id"]: r["status"] for r in target().table.read().collect()} == expected
    assert {r["order_id"]: r["status"] for r in target().run(orders).collect()} == expected


def test_commits_keep_their_order_when_the_clock_is_set_back(spark, workdir, monkeypatch):
    ticks = iter([3_000, 2_000, 1_000])
    monkeypatch.setattr("gatehouse.sources.warehouse.time.time_ns", lambda: next(ticks))
    first = Warehouse(spark, workdir)
    first.commit("mart", "a", ["t"])
    first.commit("mart", "b", ["t"])
    later = Warehouse(spark, workdir)
    assert later.latest_commit("mart").version == "b"
    later.commit("mart", "c", ["t"])
    assert [c.version for c in Warehouse(spark, workdir).commits("mart")] == ["a", "b", "c"]


# Made-up rules for lines: ids and pairs of columns must not repeat, quantities come from a list.
_LINE_RULES = [
    Rule("staging", "stg_order_items", 1, "row_count", "lines landed"),
    Rule("staging", "stg_order_items", 2, "duplicate_count", "one row per item", column_name="item_id"),
    Rule("staging", "stg_order_items", 3, "duplicate_count", "one line per product", columns=("order_id", "product_id")),
    Rule("staging", "stg_order_items", 4, "invalid_count", "known quantities", column_name="quantity", allowed_values=("1", "2")),
]
