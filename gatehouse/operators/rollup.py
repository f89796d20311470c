"""Dashboard figures for every choice of month, country, segment and status.

A choice sets each dimension to one value or to all of them. The figures are totals, so a change of
some orders is taken in by subtracting what these orders added before and adding what they add now.
Distinct order counts allow that too, as long as an order's rows are always taken together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import MONEY_SUM, sum_or_zero
from gatehouse.operators import dashboard

DIMENSIONS = ("order_month", *dashboard.DIMENSIONS)
_TOTALS = ("nb_orders", "n_rows", "n_lines", "revenue")


def _sums(totals: DataFrame) -> list[Column]:
    return [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in _TOTALS]


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DIMENSIONS).agg(*_sums(totals))


def choice_totals(mart: DataFrame) -> DataFrame:
    """Totals of the order mart's dated rows per choice that a row meets; null stands for all values.

    A row with a null country, segment or status counts only where that dimension is left open. Nearly
    every order has one combination of values, and such orders are counted per combination before
    these are summed into choices. Only orders with several go into every choice by themselves.
    """
    # Dealt by order once, the rows serve both the grouping and the window below.
    rows = mart.where("order_date IS NOT NULL").withColumn("order_month", F.trunc("order_date", "month")).repartition("order_id")
    cells = rows.groupBy("order_id", *DIMENSIONS).agg(
        F.count("*").alias("n_rows"), F.sum("nb_products").alias("n_lines"), sum_or_zero(F.col("total_amount")).alias("revenue")
    )
    several = F.count("*").over(Window.partitionBy("order_id")) > 1
    cells = cells.withColumn("several", several & F.col("order_id").isNotNull())
    combined = _summed(cells.withColumn("nb_orders", (F.col("order_id").isNotNull() & ~F.col("several")).cast("long")))
    is_open = [F.grouping(d).alias(f"open_{d}") for d in DIMENSIONS]
    met = reduce(lambda a, b: a & b, [(F.col(f"open_{d}") == 1) | F.col(d).isNotNull() for d in DIMENSIONS])
    sums = combined.cube(*DIMENSIONS).agg(*_sums(combined), *is_open)
    repeated = cells.where("several").cube(*DIMENSIONS).agg(F.count_distinct("order_id").alias("nb_orders"), *is_open)
    repeated = repeated.select("*", F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast(MONEY_SUM).alias("revenue"))
    return _summed(sums.unionByName(repeated).where(met).select(*DIMENSIONS, *_TOTALS))


def updated_totals(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Stored totals with some orders' mart rows ``before`` replaced by those ``after``.

    Both hold every row of these orders. Choices that no row meets any more are left out.
    """
    removed = choice_totals(before).select(*DIMENSIONS, *[(-F.col(c)).cast(stored.schema[c].dataType).alias(c) for c in _TOTALS])
    return _summed(reduce(DataFrame.unionByName, [stored, removed, choice_totals(after)])).where("n_rows > 0")


def figures(totals: DataFrame) -> DataFrame:
    """Distinct orders, revenue, mean basket and mean lines per mart row of each choice."""
    return totals.select(
        *DIMENSIONS,
        "nb_orders",
        F.col("revenue").alias("total_revenue"),
        (F.col("revenue").cast("double") / F.col("n_rows")).alias("avg_basket"),
        (F.col("n_lines").cast("double") / F.col("n_rows")).alias("avg_lines"),
    )


def breakdown(rollup: DataFrame, by: str | None = None, **chosen: object) -> DataFrame:
    """The rollup's rows for a dashboard panel: one per value of ``by``, or a single one without it.

    ``chosen`` sets other dimensions to one value each; the rest stay open. Reads no orders.
    """
    unknown = {*chosen, *filter(None, [by])} - set(DIMENSIONS)
    if unknown or by in chosen:
        raise ValueError(f"can't break down by {by} with {sorted(chosen)} chosen; dimensions are {', '.join(DIMENSIONS)}")
    for d in DIMENSIONS:
        column = F.col(d)
        rollup = rollup.where(column.isNotNull() if d == by else column == F.lit(chosen[d]) if d in chosen else column.isNull())
    return rollup
