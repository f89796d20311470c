"""Source tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The four retail sources and the rule table a pipeline run reads.
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
ORDERS = "order_headers"
LINES = "order_lines"
RULES = "check_rules"


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(source_path(source_dir, name))
