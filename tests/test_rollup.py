"""Dashboard figures for every choice of filters, kept up to date over several runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import dashboard, rollup
from gatehouse.plans import report_sql, retail
from gatehouse.plans.incremental import IncrementalOrderMart, OrderMartWithRollup
from gatehouse.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_figures_after_two_runs_equal_sql(spark, data_dir, workdir, dataset):
    source = f"{data_dir}/{dataset}"
    orders, lines = (spark.read.parquet(f"{source}/{n}.parquet") for n in ("order_headers", "order_lines"))
    inputs = retail.source_inputs(spark, source)
    mart = OrderMartWithRollup(Warehouse(spark, workdir), inputs.customers, inputs.products)
    early = F.col("loaded_at") < "2025-01-01"
    mart.run(orders.where(early), lines.where(early))
    mart.run(orders, lines)
    assert_same_rows(rows_of(rollup.figures(mart.totals())), duck_rows(source, report_sql.DASHBOARD_ROLLUP))


MART = "order_id bigint, order_date date, status string, customer_country string, customer_segment string, nb_products bigint, total_amount decimal(38,2)"


def _mart(spark, rows):
    return spark.createDataFrame([], MART) if not rows else spark.createDataFrame(rows, "order_id bigint, d string, status string, customer_country string, customer_segment string, nb_products bigint, a double").selectExpr(
        "order_id", "CAST(d AS date) AS order_date", "status", "customer_country", "customer_segment", "nb_products", "CAST(a AS decimal(38,2)) AS total_amount")


def test_an_order_with_several_rows_counts_once_per_choice(spark):
    mart = _mart(spark, [
        (1, "2024-01-05", "shipped", "FR", "vip", 1, 10.0), (1, "2024-02-05", "pending", "FR", "vip", 1, 10.0),
        (2, "2024-01-09", "shipped", None, "vip", 3, 5.5), (None, "2024-01-09", "shipped", "FR", None, 0, 0.0), (3, None, "shipped", "FR", "vip", 1, 7.0),
    ])
    totals = rollup.choice_totals(mart)
    figures = rollup.figures(totals)
    total = rollup.breakdown(figures).first()
    assert (total.nb_orders, float(total.total_revenue), total.avg_lines) == (2, 25.5, 1.25)
    assert {r.status: r.nb_orders for r in rollup.breakdown(figures, "status").collect()} == {"shipped": 2, "pending": 1}
    assert {r.customer_country: r.nb_orders for r in rollup.breakdown(figures, "customer_country", status="shipped").collect()} == {"FR": 1}
    with pytest.raises(ValueError):
        rollup.breakdown(figures, "status", status="shipped")

    # Order 1 loses its pending row: that choice goes, the others follow, and those of order 2 stay.
    before, after = mart.where("order_id = 1"), mart.where("order_id = 1 AND status = 'shipped'")
    changed = rollup.updated_totals(totals, before, after)
    rest = rollup.choice_totals(mart.where("NOT (order_id <=> 1 AND status = 'pending')"))
    assert_same_rows(rows_of(changed), rows_of(rest))
    assert rollup.choice_totals(_mart(spark, [])).where("nb_orders > 0").count() == 0


def test_a_mart_stored_without_figures_gets_them_with_its_next_run(spark, data_dir, workdir):
    source = f"{data_dir}/sf0.001"
    orders, lines = (spark.read.parquet(f"{source}/{n}.parquet") for n in ("order_headers", "order_lines"))
    inputs = retail.source_inputs(spark, source)
    early = F.col("loaded_at") < "2025-01-01"
    IncrementalOrderMart(Warehouse(spark, workdir), inputs.customers, inputs.products).run(orders.where(early), lines.where(early))
    mart = OrderMartWithRollup(Warehouse(spark, workdir), inputs.customers, inputs.products)
    mart.run(orders, lines)
    total = rollup.breakdown(rollup.figures(mart.totals())).first()
    kpis = dashboard.kpi_summary(dashboard.filter_date_range(mart.current())).first()
    assert (total.nb_orders, total.total_revenue) == (kpis.nb_orders, kpis.total_revenue)
