"""Runnable jobs: each takes a session and a folder of source tables.

Every job reads the given tables whole (or data Spark derives from them) and
returns a DataFrame. Jobs that store tables write under the session's
shared work folder (see :func:`gatehouse.session.dataset_root`), one folder
per source folder, so repeated runs replace rather than accumulate results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gatehouse.functions.columns import line_total as line_total_expr
from gatehouse.functions.columns import to_money
from gatehouse.operators import clean, dashboard, diagnostics, quality
from gatehouse.operators.enrich import orders_with_items as pair_orders_with_items
from gatehouse.operators.marts import category_ranking as rank_categories
from gatehouse.plans import retail
from gatehouse.plans.drills import schema_drift_drill as drift_drill
from gatehouse.plans.pipeline import Pipeline, retry
from gatehouse.plans.pipeline import load_validation as validate_sample
from gatehouse.session import dataset_root
from gatehouse.sources import csv as csv_io
from gatehouse.sources.files import CUSTOMERS, LINES, ORDERS, PRODUCTS, RULES, read_source, source_path
from gatehouse.sources.warehouse import RAW, Warehouse, repointed_view, view_text

# Allowed values used by the single-check jobs (the rule table carries the suites' own).
ORDER_STATUSES = ("pending", "shipped", "cancelled")


def pipeline(spark: SparkSession, source_dir: str, scope: str) -> Pipeline:
    """The pipeline over ``source_dir``, storing under the job's folder of the session's work folder."""
    return Pipeline(spark, source_dir, dataset_root(spark, source_dir, scope), retry_delay_seconds=1.0)


def _distinct(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return clean.drop_duplicate_rows(read_source(spark, source_dir, name))


# -- ingestion and raw layer ------------------------------------------------------

def ingest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four sources into the raw layer; rows read and loaded per table."""
    return pipeline(spark, source_dir, "ingest_sources").ingest()


def staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order lines into raw table order_items; rows written, counted while writing."""
    _, written = pipeline(spark, source_dir, "staging_load").load_source("order_items")
    return spark.createDataFrame([("order_items", written)], "table_name string, rows_loaded bigint")


def load_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and the first five rows of the freshly loaded raw orders table."""
    p = pipeline(spark, source_dir, "load_validation")
    p.load_source("orders")
    return validate_sample(p.warehouse.read(RAW, "orders"), "order_id")


def staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stg_orders view over the raw orders table loaded from the order file drops."""
    p = pipeline(spark, source_dir, "staging_views")
    p.load_source("orders")
    p.register_staging_views()
    return p.staging_tables()["stg_orders"]


def stringify_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The products table with every value as text."""
    return clean.stringify_columns(read_source(spark, source_dir, PRODUCTS))


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order line once."""
    return _distinct(spark, source_dir, LINES)


def typed_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The all-text raw order lines converted to declared types; bad text fails the query."""
    p = pipeline(spark, source_dir, "typed_staging")
    p.load_source("order_items")
    return retail.typed(p.warehouse.read(RAW, "order_items"), "order_items")


def remap_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """stg_customers re-pointed at renamed customer columns, then restored.

    The returned rows are those the re-pointed view gave; the view's
    original definition is back in place when this returns.
    """
    w = Warehouse(spark, dataset_root(spark, source_dir, "remap_columns"))
    customers = read_source(spark, source_dir, CUSTOMERS)
    mapping = {"customer_id": "id", "country": "region", "signup_date": "created_at", "segment": "tier"}
    clean.remap_columns(customers, mapping)
    path = source_path(source_dir, CUSTOMERS)
    view = w.view_name("stg_customers")
    if view_text(spark, view) is None:
        w.register_view("stg_customers", path)
    projection = ", ".join(f"`{c}` AS `{mapping.get(c, c)}`" for c in customers.columns)
    with repointed_view(spark, view, f"SELECT {projection} FROM parquet.`{path}`"):
        rows = spark.table(view)
    return rows


def table_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back up four customer columns, restore them from the backup and drop it; the restored rows."""
    w = Warehouse(spark, dataset_root(spark, source_dir, "table_snapshot"))
    customers = read_source(spark, source_dir, CUSTOMERS)
    w.replace("backup", "customers", customers.select("customer_id", "country", "signup_date", "segment"))
    w.replace("restored", "customers", w.read("backup", "customers"))
    w.drop("backup", "customers")
    return w.read("restored", "customers")


def mart_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the category mart as a new version and read it through its name."""
    w = Warehouse(spark, dataset_root(spark, source_dir, "mart_materialize"))
    mart = retail.category_mart(retail.source_inputs(spark, source_dir))
    w.replace_versioned("published", {retail.MART_CATEGORIES: mart})
    w.publish("published", [retail.MART_CATEGORIES])
    return spark.table(w.view_name(retail.MART_CATEGORIES))


def csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order lines as headed CSV files and read the folder back with their types."""
    lines = read_source(spark, source_dir, LINES)
    path = f"{dataset_root(spark, source_dir, 'csv_sink')}/export/order_lines_csv"
    csv_io.csv_sink(lines, path)
    return csv_io.csv_scan(spark, path, schema=lines.schema)


# -- models ------------------------------------------------------------------------

def line_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order line's exact total in cents."""
    lines = _distinct(spark, source_dir, LINES)
    price = to_money(F.col("unit_price"), lines.schema["unit_price"].dataType)
    return lines.select(
        "item_id",
        "quantity",
        price.alias("unit_price"),
        line_total_expr(F.col("quantity"), price).alias("total_price"),
    )


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.enriched(retail.source_inputs(spark, source_dir))[0]


def order_items_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.enriched(retail.source_inputs(spark, source_dir))[1]


def orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return pair_orders_with_items(*retail.enriched(retail.source_inputs(spark, source_dir)))


def mart_orders_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.order_mart(retail.source_inputs(spark, source_dir))


def mart_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.category_mart(retail.source_inputs(spark, source_dir))


def category_ranking(spark: SparkSession, source_dir: str, direction: str = "desc") -> DataFrame:
    return rank_categories(mart_revenue_by_category(spark, source_dir), direction)


# -- pipeline steps ----------------------------------------------------------------

def staging_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw layer and run the blocking staging suite on it."""
    p = pipeline(spark, source_dir, "staging_gate")
    p.ingest()
    return p.gate()


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw layer and build both enriched tables and both marts as one version."""
    p = pipeline(spark, source_dir, "build_marts")
    p.ingest()
    return retry(p.build, delay_seconds=p.retry_delay_seconds)


def mart_test_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts from the given tables and run the sixteen column tests on them."""
    p = pipeline(spark, source_dir, "mart_test_run")
    p.ingest()
    p.build()
    return p.test()


def gated_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full gated run; one status row per step reached and one for the run."""
    return pipeline(spark, source_dir, "gated_run").run(skip_ingest=False)


def suite_intermediate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The advisory intermediate suite on the two enriched tables."""
    p = pipeline(spark, source_dir, "suite_intermediate")
    orders_e, items_e = retail.enriched(retail.source_inputs(spark, source_dir))
    return quality.explained_suite(
        spark, {retail.INT_ORDERS: orders_e, retail.INT_ITEMS: items_e}, p.suite("intermediate")
    )


def suite_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The advisory mart suite on both marts."""
    p = pipeline(spark, source_dir, "suite_marts")
    order_mart, category_mart = retail.marts(*retail.enriched(retail.source_inputs(spark, source_dir)))
    return quality.explained_suite(
        spark, {retail.MART_ORDERS: order_mart, retail.MART_CATEGORIES: category_mart}, p.suite("marts")
    )


def suite_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """PASS/FAIL/WARN totals of the staging, intermediate and mart suites, and overall."""
    p = pipeline(spark, source_dir, "suite_summary")
    p.ingest()
    staging = p.gate()
    # The raw tables hold distinct rows already, so the models need no further pass to remove repeats.
    orders_e, items_e = retail.enriched(p.typed_inputs())
    order_mart, category_mart = retail.marts(orders_e, items_e)
    intermediate = quality.explained_suite(spark, {retail.INT_ORDERS: orders_e, retail.INT_ITEMS: items_e}, p.suite("intermediate"))
    marts = quality.explained_suite(spark, {retail.MART_ORDERS: order_mart, retail.MART_CATEGORIES: category_mart}, p.suite("marts"))
    return quality.suite_summary(staging.unionByName(intermediate).unionByName(marts))


def schema_drift_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename the customer columns, gate the drift, then restore the original table."""
    p = pipeline(spark, source_dir, "schema_drift_drill")
    p.ingest()
    return drift_drill(p)


# -- single checks and tests --------------------------------------------------------

def check_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required customer columns, one deliberately mis-cased, checked case-sensitively."""
    customers = read_source(spark, source_dir, CUSTOMERS)
    missing, value, outcome = quality.check_schema(
        customers, ["customer_id", "country", "signup_date", "segment", "Segment"]
    )
    return spark.createDataFrame([(missing, value, outcome)], "missing array<string>, value double, outcome string")


def _one(spark: SparkSession, df: DataFrame, **rule) -> DataFrame:
    r = quality.Rule(suite="adhoc", table_name="t", check_no=1, name=rule.pop("name", "check"), **rule)
    return quality.single_check(spark, df, r)


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one(spark, read_source(spark, source_dir, ORDERS), kind="row_count", op=">", threshold=0)


def check_row_count_between(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one(spark, read_source(spark, source_dir, LINES), kind="row_count_between", lo=1, hi=None)


def check_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one(spark, read_source(spark, source_dir, LINES), kind="missing_count", column_name="product_id")


def check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one(spark, read_source(spark, source_dir, ORDERS), kind="duplicate_count", column_name="order_id")


def check_invalid(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one(
        spark, read_source(spark, source_dir, ORDERS),
        kind="invalid_count", column_name="status", allowed_values=ORDER_STATUSES,
    )


def check_min(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_source(spark, source_dir, LINES)
    text = lines.select(F.col("unit_price").cast("string").alias("unit_price"))
    return _one(spark, text, kind="min", column_name="unit_price", warn_below=0.0)


def test_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.test_unique(read_source(spark, source_dir, ORDERS), "order_id")


def test_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.test_not_null(read_source(spark, source_dir, ORDERS), "customer_id")


def test_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.test_accepted_values(read_source(spark, source_dir, ORDERS), "status", ORDER_STATUSES)


def invalid_value_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_value_sample(read_source(spark, source_dir, ORDERS), "status", ORDER_STATUSES)


def quarantine_failing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines breaking a blocking row-level staging rule, with the rules' names.

    Clean and quarantined lines are stored apart in one write, split by a
    partition column; the quarantined part is read back.
    """
    rules = quality.load_rules(read_source(spark, source_dir, RULES), "staging")
    lines = _distinct(spark, source_dir, LINES)
    marked = diagnostics.mark_rule_breaks(lines, [r for r in rules if r.table_name == "stg_order_items"])
    root = dataset_root(spark, source_dir, "quarantine_failing_lines")
    path = f"{root}/quarantine/order_lines"
    split = marked.withColumn("quarantined", F.size("reasons") > 0)
    split.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    # With the schema given, a table without lines reads as an empty one.
    return spark.read.schema(split.schema).parquet(path).filter("quarantined").select(*marked.columns)


# -- dashboard ---------------------------------------------------------------------------

def _rows(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.dashboard_rows(mart_orders_summary(spark, source_dir), **filters)


def filter_date_range(
    spark: SparkSession, source_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return dashboard.filter_date_range(mart_orders_summary(spark, source_dir), start, end)


def filter_dimensions(spark: SparkSession, source_dir: str, countries=None, segments=None, statuses=None) -> DataFrame:
    return dashboard.filter_dimensions(mart_orders_summary(spark, source_dir), countries, segments, statuses)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_summary(_rows(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.daily_revenue(_rows(spark, source_dir))


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.status_distribution(_rows(spark, source_dir))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.revenue_by_country(_rows(spark, source_dir))


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.revenue_by_segment(_rows(spark, source_dir))


def revenue_by_segment_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.revenue_by_segment_long(dashboard.revenue_by_segment(_rows(spark, source_dir)))


def dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.dimension_values(mart_orders_summary(spark, source_dir))


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.date_bounds(mart_orders_summary(spark, source_dir))


def order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.order_detail(_rows(spark, source_dir))


# -- diagnostics ---------------------------------------------------------------------------

def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = retail.source_inputs(spark, source_dir)
    orders_e, items_e = retail.enriched(inputs)
    order_mart, category_mart = retail.marts(orders_e, items_e)
    return diagnostics.mart_reconciliation(order_mart, category_mart, items_e, read_source(spark, source_dir, ORDERS))


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.orphan_key_report(
        read_source(spark, source_dir, ORDERS),
        read_source(spark, source_dir, CUSTOMERS),
        read_source(spark, source_dir, LINES),
        read_source(spark, source_dir, PRODUCTS),
    )


def empty_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.empty_orders(read_source(spark, source_dir, ORDERS), read_source(spark, source_dir, LINES))


def conflicting_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.conflicting_key_rows(read_source(spark, source_dir, ORDERS))


def late_arrival_report(spark: SparkSession, source_dir: str, max_delay_days: int = 7) -> DataFrame:
    return diagnostics.late_arrival_report(read_source(spark, source_dir, ORDERS), max_delay_days)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.top_products_by_revenue(read_source(spark, source_dir, LINES))


def approx_orders_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    items = retail.enriched(retail.source_inputs(spark, source_dir))[1]
    return diagnostics.approx_orders_by_category(items)


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.approx_quantiles(mart_orders_summary(spark, source_dir), "total_amount", (0.5, 0.9, 0.99))


def approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.approx_daily_customers(read_source(spark, source_dir, ORDERS))


def monthly_partitioned_order_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order mart split by order month and summarise what was stored."""
    w = Warehouse(spark, dataset_root(spark, source_dir, "monthly_partitioned_order_mart"))
    mart = mart_orders_summary(spark, source_dir).withColumn("order_month", F.trunc("order_date", "month")).repartition("order_month")
    commit = w.replace_versioned("monthly", {retail.MART_ORDERS: mart}, partition_by={retail.MART_ORDERS: ["order_month"]})
    # With the schema given, a mart without orders reads as an empty table.
    stored = spark.read.schema(mart.schema).parquet(w.version_path("monthly", commit.version, retail.MART_ORDERS))
    return stored.groupBy("order_month").agg(
        F.count(F.lit(1)).cast(LongType()).alias("n_rows"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
    )


def conflicting_line_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.conflicting_line_rows(read_source(spark, source_dir, LINES))


def category_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = retail.source_inputs(spark, source_dir)
    return diagnostics.category_revenue_by_month(inputs.orders, retail.enriched(inputs)[1])
