"""The retail models: declared types and the composition of the two marts.

This is the one module that knows the retail table and column names. Every
function here is lazy; it returns DataFrames for the caller to store or read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from gatehouse.functions.columns import MONEY
from gatehouse.operators.clean import QUANTITY, convert_types, drop_duplicate_rows, normalize_columns
from gatehouse.operators.enrich import order_items_enriched, orders_enriched
from gatehouse.operators.marts import mart_orders_summary, mart_revenue_by_category
from gatehouse.sources.files import CUSTOMERS, LINES, ORDERS, PRODUCTS, read_source

# Raw table name for each source, in load order.
RAW_SOURCES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": LINES,
}

# Staging view name for each raw table.
STAGING_VIEWS = {
    "stg_customers": "customers",
    "stg_products": "products",
    "stg_orders": "orders",
    "stg_order_items": "order_items",
}

DECLARED_TYPES = {
    "customers": {
        "customer_id": LongType(),
        "country": StringType(),
        "signup_date": DateType(),
        "segment": StringType(),
    },
    "products": {
        "product_id": LongType(),
        "name": StringType(),
        "category": StringType(),
        "cost": MONEY,
    },
    "orders": {
        "order_id": LongType(),
        "customer_id": LongType(),
        "store_id": LongType(),
        "order_date": DateType(),
        "status": StringType(),
        "loaded_at": TimestampNTZType(),
    },
    "order_items": {
        "item_id": LongType(),
        "order_id": LongType(),
        "product_id": LongType(),
        "quantity": QUANTITY,
        "unit_price": MONEY,
        "loaded_at": TimestampNTZType(),
    },
}

INT_ORDERS = "int_orders_enriched"
INT_ITEMS = "int_order_items_enriched"
MART_ORDERS = "mart_orders_summary"
MART_CATEGORIES = "mart_revenue_by_category"


def schema(raw_table: str) -> StructType:
    """The declared columns of a raw table."""
    return StructType([StructField(name, kind) for name, kind in DECLARED_TYPES[raw_table].items()])


def typed(df: DataFrame, raw_table: str) -> DataFrame:
    """A raw (or source) table converted to its declared types; bad values fail the query."""
    return convert_types(df, DECLARED_TYPES[raw_table])


@dataclass(frozen=True)
class Inputs:
    """The four typed input tables of the models."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame


def source_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """Typed inputs straight from the sources: distinct rows, declared types."""

    def load(raw_table: str) -> DataFrame:
        src = normalize_columns(read_source(spark, source_dir, RAW_SOURCES[raw_table]))
        return typed(drop_duplicate_rows(src), raw_table)

    return Inputs(load("customers"), load("products"), load("orders"), load("order_items"))


def enriched(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """(int_orders_enriched, int_order_items_enriched)."""
    return (
        orders_enriched(inputs.orders, inputs.customers),
        order_items_enriched(inputs.lines, inputs.products),
    )


def marts(enriched_orders: DataFrame, enriched_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(mart_orders_summary, mart_revenue_by_category)."""
    return (
        mart_orders_summary(enriched_orders, enriched_items),
        mart_revenue_by_category(enriched_items),
    )


def order_mart(inputs: Inputs) -> DataFrame:
    return marts(*enriched(inputs))[0]


def category_mart(inputs: Inputs) -> DataFrame:
    return mart_revenue_by_category(enriched(inputs)[1])
