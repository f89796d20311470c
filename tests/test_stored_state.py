"""Stored tables stay whole and apart: stopped loads, builds between reads, two pipelines in one session."""

from __future__ import annotations

import pytest

from gatehouse.plans import retail
from gatehouse.plans.pipeline import Pipeline
from gatehouse.sources.warehouse import MARTS, RAW, Warehouse
from tests import fixtures


def _pipeline(spark, folder, root):
    return Pipeline(spark, folder, root, retry_delay_seconds=0.0)


def test_a_stopped_load_is_not_taken_for_a_whole_one(spark, workdir):
    p = _pipeline(spark, fixtures.write_sources(spark, f"{workdir}/src"), f"{workdir}/wh")
    p.ingest()
    assert p.raw_ready()
    loaded = p.warehouse.read(RAW, "order_items")
    part = spark.createDataFrame(loaded.limit(3).collect(), loaded.schema)
    with pytest.raises(RuntimeError, match="executor lost"):
        with p.warehouse.loading(RAW, ["order_items"]):
            p.warehouse.replace(RAW, "order_items", part)
            raise RuntimeError("executor lost")
    assert not p.raw_ready()
    statuses = [r["status"] for r in p.run(skip_ingest=True).orderBy("step_no").collect()]
    assert statuses == ["SKIP", "FAILED", "FAILED"]
    p.ingest()
    assert p.raw_ready()


def test_both_marts_come_from_one_build(spark, workdir):
    folder = fixtures.write_sources(spark, f"{workdir}/src")
    p = _pipeline(spark, folder, f"{workdir}/wh")
    p.ingest()
    p.build()
    before = p.warehouse.latest_commit(MARTS)
    # A later commit of one mart alone must not be mixed with the other mart of the build before it.
    p.warehouse.replace_versioned(MARTS, {retail.MART_CATEGORIES: p.read_mart(retail.MART_CATEGORIES).limit(0)})
    orders, categories = p.read_marts()
    assert categories.count() > 0
    assert all(before.version in df.inputFiles()[0] for df in (orders, categories))
    assert spark.table(p.warehouse.view_name(retail.MART_ORDERS)).count() == orders.count()


def _by_name(read, p) -> tuple[int, int]:
    """Lines counted by each mart, read in one query through the marts' names."""
    orders, categories = (p.warehouse.view_name(n) for n in (retail.MART_ORDERS, retail.MART_CATEGORIES))
    row = read(p.spark, f"SELECT (SELECT count(*) FROM {orders}), (SELECT sum(nb_orders) FROM {categories})").first()
    return row[0], row[1]


def test_names_show_one_build_after_every_statement(spark, workdir, monkeypatch):
    first = fixtures.write_sources(spark, f"{workdir}/one", orders=fixtures.ORDERS[:2], lines=fixtures.LINES[:2])
    p = _pipeline(spark, first, f"{workdir}/wh")
    p.ingest()
    p.build()
    read = type(spark).sql
    old = _by_name(read, p)
    p.source_dir = fixtures.write_sources(spark, f"{workdir}/two")
    p.ingest()
    seen = []

    def watched(owner, name):
        real = getattr(owner, name)

        def call(*args, **kwargs):
            result = real(*args, **kwargs)
            seen.append(_by_name(read, p))
            return result

        monkeypatch.setattr(owner, name, call)

    for owner, name in ((type(spark), "sql"), (type(p.warehouse), "write_version"), (type(p.warehouse), "commit")):
        watched(owner, name)
    p.build()
    new = _by_name(read, p)
    assert old[0] != new[0] and old[1] != new[1]
    assert len(seen) > 6 and set(seen) == {old, new}


def test_a_build_stopped_after_its_commit_shows_whole_marts(spark, workdir, monkeypatch):
    p = _pipeline(spark, fixtures.write_sources(spark, f"{workdir}/one", orders=fixtures.ORDERS[:2], lines=fixtures.LINES[:2]), f"{workdir}/wh")
    p.ingest()
    p.build()
    read = type(spark).sql
    old = _by_name(read, p)
    p.source_dir = fixtures.write_sources(spark, f"{workdir}/two")
    p.ingest()

    def stopped(*_):
        raise RuntimeError("driver lost")

    with monkeypatch.context() as m:
        m.setattr(Pipeline, "publish", stopped)
        with pytest.raises(RuntimeError, match="driver lost"):
            p.build()
    assert _by_name(read, p) == old
    p.publish()
    assert _by_name(read, p)[0] == p.read_marts()[0].count() != old[0]


def test_names_read_only_the_files_of_one_version(spark, workdir):
    w = Warehouse(spark, f"{workdir}/wh")
    for n in (3, 5):
        w.replace_versioned("marts", {"numbers": spark.range(n)})
        w.publish("marts", ["numbers"])
    named = spark.table(w.view_name("numbers"))
    plan = named._jdf.queryExecution().executedPlan().toString()
    assert named.count() == 5 and named.columns == ["id"]
    assert f"= {w.latest_commit('marts').version})]" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_two_pipelines_keep_their_views_apart(spark, workdir):
    one = _pipeline(spark, fixtures.write_sources(spark, f"{workdir}/one"), f"{workdir}/wh1")
    two = _pipeline(spark, fixtures.write_sources(spark, f"{workdir}/two", lines=fixtures.LINES[:2]), f"{workdir}/wh2")
    one.ingest()
    two.ingest()
    assert two.staging_tables()["stg_order_items"].count() == 2
    assert one.staging_tables()["stg_order_items"].count() > 2


def test_failed_value_checks_show_the_bad_values(spark, workdir):
    orders = [*fixtures.ORDERS, (999, *fixtures.ORDERS[0][1:4], "returned", *fixtures.ORDERS[0][5:])]
    p = _pipeline(spark, fixtures.write_sources(spark, f"{workdir}/src", orders=orders), f"{workdir}/wh")
    p.ingest()
    failed = p.gate().where("kind = 'invalid_count' AND column_name = 'status'").first()
    assert failed["outcome"] == "FAIL" and "'returned'" in failed["detail"]
