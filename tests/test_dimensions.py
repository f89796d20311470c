"""Changed customers and products: what counts as a change, and marts that follow it."""

from __future__ import annotations

from gatehouse.plans import dimensions, retail
from gatehouse.sources.warehouse import Warehouse
from tests import fixtures


def test_changes_ignore_order_repeats_and_equal_nulls(spark):
    schema = "k bigint, v string"
    before = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (3, "c"), (4, "d"), (5, "x"), (5, "x"), (None, "n")], schema)
    after = spark.createDataFrame([(1, None), (1, "a"), (1, "a"), (2, "B"), (4, "d"), (4, "e"), (5, "x"), (6, None), (None, "m")], schema)
    found = {r["id"]: tuple(r)[1:] for r in dimensions.changed_keys(before, after, "k").collect()}
    assert found == {2: ("changed", 1, 1), 3: ("removed", 1, 0), 4: ("changed", 1, 2), 6: ("added", 0, 1)}


def test_refreshed_marts_equal_new_ones(spark, workdir):
    folder = fixtures.write_sources(spark, f"{workdir}/src")
    customers, products, orders, lines = (spark.read.parquet(f"{folder}/{n}.parquet") for n in retail.RAW_SOURCES.values())
    # Earlier extracts: one customer and one product unknown, the others under another name, one product listed twice.
    old_customers = customers.where("customer_id != 1").selectExpr("customer_id", "'XX' AS country", "signup_date", "segment")
    old_products = products.where("product_id != 10").selectExpr("product_id", "name", "upper(category) AS category", "cost")
    old_products = old_products.unionByName(products.where("product_id = 11"))
    marts = dimensions.MartRefresh(Warehouse(spark, f"{workdir}/wh"), old_customers, old_products)
    marts.run(orders, lines)
    changes = marts.refresh(customers, products)
    # Both marts read one log of lines, whose rows are distinct already.
    assert marts.categories.log is marts.orders.lines_log
    assert marts.landed()[1].count() == lines.distinct().count()
    rows = {r["id"]: r["fact_rows"] for r in dimensions.with_fact_rows(changes[1], marts.landed()[1], "product_id").collect()}
    assert rows == {i: lines.where(f"product_id = {i}").distinct().count() for i in rows} and rows
    inputs = retail.Inputs(*(retail.typed(t.distinct(), n) for t, n in zip((customers, products, orders, lines), retail.RAW_SOURCES)))
    for found, expected in ((marts.orders.current(), retail.order_mart(inputs)), (marts.categories.current(), retail.category_mart(inputs))):
        assert sorted(map(str, found.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
