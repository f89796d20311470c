"""Versions of re-sent rows over time, and reports rebuilt as they stood at an earlier moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gatehouse.functions.columns import MONEY_SUM, line_total, sum_or_zero, to_money

ORDER_TIE_BREAK = ("status", "store_id", "customer_id", "order_date")
LINE_TIE_BREAK = ("quantity", "unit_price", "order_id", "product_id")


def versions(rows: DataFrame, key: str, tie_break: Sequence[str], time_column: str = "loaded_at") -> DataFrame:
    """Every version of each non-null key, with the period [valid_from, valid_to) in which it held.

    ``tie_break`` names all columns that make up a version. Of rows landed at the same instant the
    one with the least values counts (nulls first); a row equal to the version before it adds none.
    The current version has a null ``valid_to``.
    """
    state = F.struct(*tie_break)
    landed = rows.where(F.col(key).isNotNull()).groupBy(key, F.col(time_column).alias("valid_from")).agg(F.min(state).alias("_state"))
    in_time = Window.partitionBy(key).orderBy("valid_from")
    changed = landed.withColumn("_before", F.lag(F.struct("_state")).over(in_time)).where(
        F.col("_before").isNull() | ~F.col("_before._state").eqNullSafe(F.col("_state"))
    )
    held = changed.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return held.select(key, *[F.col(f"_state.{c}").alias(c) for c in tie_break], "valid_from", "valid_to")


def held_at(time: Column, valid_from: Column, valid_to: Column) -> Column:
    """Whether a version was the latest among the rows landed before ``time``."""
    return (valid_from < time) & (valid_to.isNull() | (valid_to >= time))


def restated_revenue(orders: DataFrame, lines: DataFrame, close_days: int = 5) -> DataFrame:
    """Orders and revenue per order month, as known when the month closed and as known today.

    A month closes at the end of day ``close_days`` of the next month. Both figures come from one
    join of order versions with line versions: each pair counts for the states in which both held.
    """
    month = F.trunc("order_date", "month")
    order_versions = (
        versions(orders, "order_id", ORDER_TIE_BREAK)
        .where(F.col("order_date").isNotNull())
        .withColumn("order_month", month)
        .withColumn("closes", F.date_add(F.add_months("order_month", 1), close_days).cast("timestamp_ntz"))
        .select(
            "order_id", "order_month", "closes",
            held_at(F.col("closes"), F.col("valid_from"), F.col("valid_to")).alias("at_close"),
            F.col("valid_to").isNull().alias("now"),
        )
        .where(F.col("at_close") | F.col("now"))
    )
    price = to_money(F.col("unit_price"), lines.schema["unit_price"].dataType)
    line_versions = versions(lines, "item_id", LINE_TIE_BREAK).select(
        "order_id", line_total(F.col("quantity"), price).alias("total_price"), "valid_from", "valid_to"
    )
    counts = order_versions.groupBy("order_month").agg(
        F.count_if("at_close").cast(LongType()).alias("orders_at_close"),
        F.count_if("now").cast(LongType()).alias("orders_now"),
    )
    line_at_close = F.col("at_close") & held_at(F.col("closes"), F.col("valid_from"), F.col("valid_to"))
    revenue = order_versions.join(line_versions, "order_id").groupBy("order_month").agg(
        sum_or_zero(F.when(line_at_close, F.col("total_price"))).alias("at_close"),
        sum_or_zero(F.when(F.col("now") & F.col("valid_to").isNull(), F.col("total_price"))).alias("now"),
    )
    zero = F.lit(0).cast(MONEY_SUM)
    both = counts.where(F.col("orders_now") > 0).join(revenue, "order_month", "left")
    return both.select(
        "order_month",
        "orders_at_close",
        F.coalesce("at_close", zero).alias("revenue_at_close"),
        "orders_now",
        F.coalesce("now", zero).alias("revenue_now"),
        (F.coalesce("now", zero) - F.coalesce("at_close", zero)).cast(MONEY_SUM).alias("adjustment"),
    )
