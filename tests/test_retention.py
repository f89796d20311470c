"""Stored versions: which stay, which are deleted, and when."""

from __future__ import annotations

import datetime as dt

import pytest

from gatehouse.plans import report_sql, retention
from gatehouse.sources.warehouse import Warehouse
from tests import fixtures
from tests.helpers import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_kept_versions_equal_sql(spark, data_dir, dataset):
    source = f"{data_dir}/{dataset}"
    expected = duck_rows(source, report_sql.RETAINED_CATEGORY_VERSIONS)
    assert_same_rows(rows_of(retention.retained_mart_versions(spark, source)), expected, False)
    # Nothing new has landed: the same versions again.
    assert_same_rows(rows_of(retention.retained_mart_versions(spark, source)), expected, False)


def test_a_version_stays_until_its_reader_is_done(spark, workdir):
    w = Warehouse(spark, f"{workdir}/wh")
    for n in range(3):
        w.replace_versioned("marts", {"numbers": spark.range(n)}, mark=str(n))
    zero, one, two = (c.version for c in w.commits("marts"))
    with w.reading("marts", zero):
        assert w.expire("marts", 1) == [one]
        assert spark.read.parquet(w.version_path("marts", zero, "numbers")).count() == 0
        with pytest.raises(LookupError), w.reading("marts", zero):
            pass
    assert w.expire("marts", 1) == [zero] and w.expire("marts", 1) == []
    assert w.read_current("marts", "numbers").count() == 2 and [c.version for c in w.retained("marts", 5)] == [two]
    # Another run's versions are given up, but their files are not touched.
    later = Warehouse(spark, w.root)
    later.replace_versioned("marts", {"numbers": spark.range(9)}, mark="9")
    assert later.expire("marts", 1) == [] and spark.read.parquet(w.version_path("marts", two, "numbers")).count() == 2


def test_a_stopped_publication_leaves_earlier_versions_and_is_resumed(spark, workdir, monkeypatch):
    # Made-up lines over four quarters, none in the second; the last order is counted before.
    rows = [(i, order, 1, 1, 10.0, dt.datetime(2024, month, 3)) for i, (order, month) in enumerate([(1, 2), (2, 7), (1, 11)])]
    lines = spark.createDataFrame(rows, fixtures.LINE_SCHEMA)
    products = spark.createDataFrame([(1, "home")], "product_id long, category string")
    w = Warehouse(spark, f"{workdir}/wh")
    real, calls = Warehouse.commit, []

    def commit(self, layer, version, tables, mark=None):
        if tables:
            calls.append(mark)
        if len(calls) == 3:
            raise RuntimeError("driver lost")
        return real(self, layer, version, tables, mark)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "commit", commit)
        with pytest.raises(RuntimeError, match="driver lost"):
            retention.publish_quarters(w, lines, products, keep=3)
    assert [c.mark for c in w.retained(retention.LAYER, 3)] == ["2024-01-01", "2024-04-01"]
    found = retention.publish_quarters(Warehouse(spark, w.root), lines, products, keep=3).orderBy("version_quarter").collect()
    assert [(r["version_quarter"].month, r["nb_orders"], int(r["total_revenue"])) for r in found] == [(4, 1, 10), (7, 2, 20), (10, 2, 30)]
