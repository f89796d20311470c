"""The two marts: one row per order, and revenue per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gatehouse.functions.columns import MONEY_SUM, exact_sum, sum_or_zero
from gatehouse.functions.ordering import small_ranked
from gatehouse.operators.enrich import ORDER_SUMMARY_KEYS


def mart_orders_summary(enriched_orders: DataFrame, enriched_items: DataFrame) -> DataFrame:
    """One row per (order_id, order_date, status, customer_country, customer_segment).

    ``nb_products`` counts the order's lines with a non-null product id and
    ``total_amount`` sums their totals (0.00 when none). Order rows that repeat
    the five keys count their lines once per row, as joining every order row
    to every line and grouping would.

    Lines are first summed per order_id, so the join pairs each order row with
    a single partial row instead of every line, and the shuffle carries one
    row per order. The join's hash partitioning on order_id also serves the
    final grouping, which adds no shuffle. Order rows without an order_id have
    no lines; they are grouped apart, so that they never gather in one task.
    """
    per_order = enriched_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("product_id").alias("_lines"),
        F.sum("total_price").alias("_amount"),
    )
    orders = enriched_orders.select(*ORDER_SUMMARY_KEYS)
    joined = orders.where(F.col("order_id").isNotNull()).join(per_order, on="order_id", how="left")
    summed = joined.groupBy(*ORDER_SUMMARY_KEYS).agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast(LongType()).alias("nb_products"),
        sum_or_zero(F.col("_amount")).alias("total_amount"),
    )
    without_id = orders.where(F.col("order_id").isNull()).distinct()
    return summed.unionByName(
        without_id.select("*", F.lit(0).cast(LongType()).alias("nb_products"), F.lit(0).cast(MONEY_SUM).alias("total_amount"))
    )


def summarize_order_pairs(pairs: DataFrame) -> DataFrame:
    """The order mart straight from order/line pairs (``orders_with_items``)."""
    return pairs.groupBy(*ORDER_SUMMARY_KEYS).agg(
        F.count("product_id").cast(LongType()).alias("nb_products"),
        sum_or_zero(F.col("total_price")).alias("total_amount"),
    )


def mart_revenue_by_category(enriched_items: DataFrame) -> DataFrame:
    """Distinct orders and line revenue per product category.

    Lines of any order count, existing or not; an order counts once in every
    category it touches. Lines without a product form the null category.
    Revenue is null when a category has no priced line.
    """
    return enriched_items.groupBy("product_category").agg(
        F.count_distinct("order_id").cast(LongType()).alias("nb_orders"),
        exact_sum(F.col("total_price")).alias("total_revenue"),
    )


def category_ranking(category_mart: DataFrame, direction: str = "desc") -> DataFrame:
    """Categories numbered by revenue: descending for the mart, ascending for the chart.

    Null revenue comes last; ties go to the category name, null last.
    """
    if direction not in ("desc", "asc"):
        raise ValueError("direction must be 'desc' or 'asc'")
    revenue = F.col("total_revenue")
    first = revenue.desc_nulls_last() if direction == "desc" else revenue.asc_nulls_last()
    return small_ranked(
        category_mart.select("product_category", "nb_orders", F.col("total_revenue").cast(MONEY_SUM)),
        [first, F.col("product_category").asc_nulls_last()],
    )
