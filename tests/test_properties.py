"""Properties: cleaning is idempotent, a fused suite equals its checks run singly,
results do not depend on partitioning, left joins on unique keys keep row counts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.operators import quality
from gatehouse.operators.clean import drop_duplicate_rows, stringify_columns
from gatehouse.operators.enrich import orders_enriched
from gatehouse.plans import retail
from gatehouse.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def odd_staging(spark, data_dir, tmp_path_factory):
    p = Pipeline(spark, f"{data_dir}/odd", str(tmp_path_factory.mktemp("wh")), retry_delay_seconds=0.0)
    p.ingest()
    return p


def test_cleaning_is_idempotent(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/order_lines.parquet")
    once = drop_duplicate_rows(lines)
    twice = drop_duplicate_rows(once)
    assert once.count() == twice.count()
    text = stringify_columns(once)
    assert stringify_columns(text).exceptAll(text).count() == 0


def test_fused_suite_equals_single_checks(spark, odd_staging):
    tables = odd_staging.staging_tables()
    rules = odd_staging.suite("staging")
    fused = {(r["table_name"], r["check_no"]): (r["value"], r["outcome"]) for r in quality.run_suite(spark, tables, rules).collect()}
    for rule in rules:
        if rule.kind == "schema":
            continue
        single = quality.run_suite(spark, tables, [rule]).first()
        assert fused[(rule.table_name, rule.check_no)] == (single["value"], single["outcome"]), rule.name


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_marts_do_not_depend_on_partitioning(spark, data_dir, partitions):
    inputs = retail.source_inputs(spark, f"{data_dir}/odd")
    shuffled = retail.Inputs(*(df.repartition(partitions) for df in (inputs.customers, inputs.products, inputs.orders, inputs.lines)))
    a, b = retail.order_mart(inputs), retail.order_mart(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c, d = retail.category_mart(inputs), retail.category_mart(shuffled)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", None])), min_size=0, max_size=12),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 8))), min_size=0, max_size=12),
)
def test_left_join_on_unique_keys_keeps_orders(spark, customers, orders):
    # Made-up customers (made unique by key) and orders with possibly unknown or null customers.
    unique = {k: v for k, v in customers}
    cust = spark.createDataFrame(
        [(k, v, None, "retail") for k, v in unique.items()], "customer_id bigint, country string, signup_date date, segment string"
    )
    ords = spark.createDataFrame(
        [(i, c[0], 1, None, "shipped") for i, c in enumerate(orders)],
        "order_id bigint, customer_id bigint, store_id bigint, order_date date, status string",
    )
    enriched = orders_enriched(ords, cust).collect()
    assert len(enriched) == len(orders)
    for row in enriched:
        expected = unique.get(row["customer_id"]) if row["customer_id"] is not None else None
        assert row["customer_country"] == expected
