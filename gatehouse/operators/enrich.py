"""Enrichment joins: add attributes of a parent row to each child row.

All three are left outer equi-joins on one key. A null key never matches,
and a key repeated on the right multiplies rows, as in SQL. Join strategy is
left to Catalyst and adaptive execution: a side that turns out small at run
time is broadcast, and a hot key (one product or one customer carrying a
large share of rows) is split across tasks by the skew-join rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import LINE_TOTAL, line_total


def lookup_join(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Left-join ``parent`` columns onto ``child`` by ``key``, renamed per ``attributes``.

    Only the key and the named attributes of the parent are read.
    """
    right = parent.select(key, *[F.col(src).alias(dst) for src, dst in attributes.items()])
    return child.join(right, on=key, how="left")


ORDER_COLUMNS = ["order_id", "customer_id", "store_id", "order_date", "status"]
CUSTOMER_ATTRIBUTES = {
    "country": "customer_country",
    "segment": "customer_segment",
    "signup_date": "customer_signup_date",
}
PRODUCT_ATTRIBUTES = {"name": "product_name", "category": "product_category"}


def orders_enriched(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's country, segment and signup date.

    Orders whose customer is missing or unknown keep null attributes.
    """
    joined = lookup_join(orders.select(*ORDER_COLUMNS), customers, "customer_id", CUSTOMER_ATTRIBUTES)
    return joined.select(*ORDER_COLUMNS, *CUSTOMER_ATTRIBUTES.values())


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``total_price`` = quantity x unit price, exact to the cent."""
    return lines.withColumn("total_price", line_total(F.col("quantity"), F.col("unit_price")))


def order_items_enriched(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with its line total and its product's name and category.

    ``lines`` carries typed ``quantity`` and two-decimal ``unit_price``. Lines
    whose product is missing or unknown keep null attributes.
    """
    priced = with_line_total(lines.select("order_id", "product_id", "quantity", "unit_price"))
    joined = lookup_join(priced, products, "product_id", PRODUCT_ATTRIBUTES)
    return joined.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        F.col("total_price").cast(LINE_TOTAL).alias("total_price"),
        "product_name",
        "product_category",
    )


ORDER_SUMMARY_KEYS = ["order_id", "order_date", "status", "customer_country", "customer_segment"]


def orders_with_items(enriched_orders: DataFrame, enriched_items: DataFrame) -> DataFrame:
    """Every enriched order paired with each of its enriched lines.

    Orders without lines keep one row with null line columns; lines whose
    order does not exist are dropped.
    """
    items = enriched_items.select("order_id", "product_id", "total_price")
    return enriched_orders.select(*ORDER_SUMMARY_KEYS).join(items, on="order_id", how="left").select(
        *ORDER_SUMMARY_KEYS, "product_id", "total_price"
    )
