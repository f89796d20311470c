"""A small hand-made retail data set with one of each awkward case.

It has a repeated product line, a negative price, a cancelled order, an
order without lines, a line without a product id, an order whose customer
does not exist and a line whose order does not exist. Values are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

D = dt.date
T = dt.datetime

CUSTOMERS = [
    (1, "FR", D(2023, 1, 1), "retail"),
    (2, "DE", D(2023, 1, 2), "vip"),
    (3, "US", D(2023, 1, 3), "enterprise"),
]
PRODUCTS = [
    (10, "Lamp", "home", "12.00"),
    (11, "Ball", "sports", "5.50"),
    (12, "Phone", "electronics", "150.00"),
]
ORDERS = [
    (100, 1, 1, D(2024, 1, 1), "shipped", T(2024, 1, 1, 9)),
    (101, 2, 2, D(2024, 1, 1), "pending", T(2024, 1, 1, 10)),
    (102, 1, 1, D(2024, 1, 2), "cancelled", T(2024, 1, 2, 9)),
    (103, 3, 3, D(2024, 1, 3), "shipped", T(2024, 1, 3, 9)),
    (104, 9, 1, D(2024, 1, 3), "shipped", T(2024, 1, 3, 10)),
]
LINES = [
    (1, 100, 10, 2, 20.00, T(2024, 1, 1, 9)),
    (2, 100, 10, 1, 20.00, T(2024, 1, 1, 9)),
    (3, 100, 11, 3, 10.50, T(2024, 1, 1, 9)),
    (4, 101, 12, 1, -99.99, T(2024, 1, 1, 10)),
    (5, 102, 11, 2, 10.25, T(2024, 1, 2, 9)),
    (6, 104, 99, 1, 7.00, T(2024, 1, 3, 10)),
    (7, 999, 12, 1, 200.00, T(2024, 1, 3, 11)),
    (8, 101, None, 2, 5.00, T(2024, 1, 1, 10)),
]

CUSTOMER_SCHEMA = "customer_id bigint, country string, signup_date date, segment string"
PRODUCT_SCHEMA = "product_id bigint, name string, category string, cost decimal(18,2)"
ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, store_id bigint, order_date date, status string, loaded_at timestamp_ntz"
)
LINE_SCHEMA = (
    "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price double, loaded_at timestamp_ntz"
)

ALLOWED = {
    "segment": ["retail", "enterprise", "vip"],
    "country": ["FR", "DE", "US", "UK", "ES"],
    "status": ["pending", "shipped", "cancelled"],
    "category": ["electronics", "clothing", "sports", "home"],
}


def frames(spark: SparkSession, lines=None, orders=None, customers=None, products=None) -> dict[str, DataFrame]:

    prods = [(p[0], p[1], p[2], Decimal(p[3])) for p in (products or PRODUCTS)]
    return {
        "shop_customers": spark.createDataFrame(customers or CUSTOMERS, CUSTOMER_SCHEMA),
        "shop_products": spark.createDataFrame(prods, PRODUCT_SCHEMA),
        "order_headers": spark.createDataFrame(orders or ORDERS, ORDER_SCHEMA),
        "order_lines": spark.createDataFrame(lines if lines is not None else LINES, LINE_SCHEMA),
    }


def rule_rows() -> list[dict]:
    """The staging and mart-test rules, shaped like the rule table."""

    def r(suite, table, no, kind, name, **kw):
        base = dict(suite=suite, table_name=table, check_no=no, kind=kind, name=name, blocking=suite == "staging")
        base.update(kw)
        return base

    s = "staging"
    rows = [
        r(s, "stg_customers", 1, "schema", "customer columns present",
          required_columns=["customer_id", "country", "signup_date", "segment"]),
        r(s, "stg_customers", 2, "row_count", "customers not empty", op=">", threshold=0.0),
        r(s, "stg_customers", 3, "missing_count", "customer id never null", column_name="customer_id", op="=", threshold=0.0),
        r(s, "stg_customers", 4, "duplicate_count", "customer id unique", column_name="customer_id", op="=", threshold=0.0),
        r(s, "stg_customers", 5, "invalid_count", "segment allowed", column_name="segment", allowed_values=ALLOWED["segment"]),
        r(s, "stg_customers", 6, "invalid_count", "country allowed", column_name="country", allowed_values=ALLOWED["country"]),
        r(s, "stg_orders", 1, "schema", "order columns present",
          required_columns=["order_id", "customer_id", "store_id", "order_date", "status"]),
        r(s, "stg_orders", 2, "row_count", "orders not empty", op=">", threshold=0.0),
        r(s, "stg_orders", 3, "missing_count", "order id never null", column_name="order_id"),
        r(s, "stg_orders", 4, "duplicate_count", "order id unique", column_name="order_id"),
        r(s, "stg_orders", 5, "missing_count", "order customer never null", column_name="customer_id"),
        r(s, "stg_orders", 6, "missing_count", "order date never null", column_name="order_date"),
        r(s, "stg_orders", 7, "invalid_count", "status allowed", column_name="status", allowed_values=ALLOWED["status"]),
        r(s, "stg_order_items", 1, "schema", "line columns present",
          required_columns=["item_id", "order_id", "product_id", "quantity", "unit_price"]),
        r(s, "stg_order_items", 2, "row_count", "lines not empty", op=">", threshold=0.0),
        r(s, "stg_order_items", 3, "missing_count", "line order_id never null", column_name="order_id"),
        r(s, "stg_order_items", 4, "missing_count", "line product_id never null", column_name="product_id"),
        r(s, "stg_order_items", 5, "missing_count", "line quantity never null", column_name="quantity"),
        r(s, "stg_order_items", 6, "missing_count", "line unit_price never null", column_name="unit_price"),
        r(s, "stg_order_items", 7, "min", "quantity at least one", column_name="quantity", fail_below=1.0),
        r(s, "stg_order_items", 8, "min", "negative unit price warning", column_name="unit_price", warn_below=0.0),
        r(s, "stg_products", 1, "schema", "product columns present", required_columns=["product_id", "name", "category", "cost"]),
        r(s, "stg_products", 2, "row_count", "products not empty", op=">", threshold=0.0),
        r(s, "stg_products", 3, "missing_count", "product id never null", column_name="product_id"),
        r(s, "stg_products", 4, "duplicate_count", "product id unique", column_name="product_id"),
        r(s, "stg_products", 5, "missing_count", "product name never null", column_name="name"),
        r(s, "stg_products", 6, "invalid_count", "category allowed", column_name="category", allowed_values=ALLOWED["category"]),
        r(s, "stg_products", 7, "min", "cost not negative", column_name="cost", fail_below=0.0),
    ]
    t = "mart_tests"
    mo, mc = "mart_orders_summary", "mart_revenue_by_category"
    cols = ["order_id", "order_date", "status", "customer_country", "customer_segment", "nb_products", "total_amount"]
    rows += [r(t, mo, i + 1, "not_null", f"not null {c}", column_name=c) for i, c in enumerate(cols)]
    rows += [
        r(t, mo, 8, "unique", "unique order_id", column_name="order_id"),
        r(t, mo, 9, "accepted_values", "accepted status", column_name="status", allowed_values=ALLOWED["status"]),
        r(t, mo, 10, "accepted_values", "accepted country", column_name="customer_country", allowed_values=ALLOWED["country"]),
        r(t, mo, 11, "accepted_values", "accepted segment", column_name="customer_segment", allowed_values=ALLOWED["segment"]),
    ]
    rows += [r(t, mc, i + 1, "not_null", f"not null {c}", column_name=c) for i, c in enumerate(["product_category", "nb_orders", "total_revenue"])]
    rows += [
        r(t, mc, 4, "unique", "unique product_category", column_name="product_category"),
        r(t, mc, 5, "accepted_values", "accepted category", column_name="product_category", allowed_values=ALLOWED["category"]),
    ]
    return rows


RULE_SCHEMA = (
    "rule_id bigint, suite string, table_name string, check_no int, kind string, column_name string, "
    "required_columns array<string>, op string, threshold double, lo bigint, hi bigint, fail_below double, "
    "warn_below double, allowed_values array<string>, name string, blocking boolean"
)


def write_sources(spark: SparkSession, folder: str, **overrides) -> str:
    """Write the fixture (with any table replaced) as Parquet sources under ``folder``."""
    tables = frames(spark, **overrides)
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    rows = []
    for i, r in enumerate(rule_rows(), start=1):
        rows.append(
            (i, r["suite"], r["table_name"], r["check_no"], r["kind"], r.get("column_name"),
             r.get("required_columns"), r.get("op"), r.get("threshold"), r.get("lo"), r.get("hi"),
             r.get("fail_below"), r.get("warn_below"), r.get("allowed_values"), r["name"], r["blocking"])
        )
    spark.createDataFrame(rows, RULE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/check_rules.parquet")
    return folder
