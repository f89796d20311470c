"""Dashboard queries over the order mart: filters, headline figures, breakdowns.

Each takes the order mart as a DataFrame (usually the stored version) and
returns a small DataFrame; the mart is never collected. Filters are plain
predicates, so on a stored mart they reach the Parquet scan, and a mart
stored by order month is pruned to the months the date range touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from gatehouse.functions.columns import MONEY_SUM, sum_or_zero
from gatehouse.functions.ordering import ranked, small_ranked

DIMENSIONS = ("customer_country", "customer_segment", "status")


def filter_date_range(mart: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Rows with start <= order_date <= end; with either bound missing, every dated row.

    When the mart carries ``order_month`` (stored split by month), the same
    range is also stated on that column so the scan skips other months.
    """
    d = F.col("order_date")
    if start is None or end is None:
        return mart.filter(d.isNotNull())
    out = mart.filter(d.between(F.lit(start), F.lit(end)))
    if "order_month" in mart.columns:
        out = out.filter(
            F.col("order_month").between(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"))
        )
    return out


def filter_dimensions(
    mart: DataFrame,
    countries: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose country, segment and status are in the given lists (exact text).

    An omitted list adds no condition; an empty list keeps no row; null
    matches no list.
    """
    out = mart
    for column, values in zip(DIMENSIONS, (countries, segments, statuses)):
        if values is not None:
            out = out.filter(F.col(column).isin(list(values)))
    return out


def dashboard_rows(
    mart: DataFrame,
    start: date | None = None,
    end: date | None = None,
    countries: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """The mart after both dashboard filters."""
    return filter_dimensions(filter_date_range(mart, start, end), countries, segments, statuses)


def kpi_summary(rows: DataFrame) -> DataFrame:
    """Revenue, distinct orders, mean basket, mean lines per order, orders with a country.

    Means are a double sum over the row count, so they keep full precision.
    No row when nothing passes the filters.
    """
    n = F.count(F.lit(1))
    return (
        rows.agg(
            sum_or_zero(F.col("total_amount")).alias("total_revenue"),
            F.count_distinct("order_id").cast(LongType()).alias("nb_orders"),
            (F.sum(F.col("total_amount").cast(DoubleType())) / n).alias("avg_basket"),
            (F.sum(F.col("nb_products").cast(DoubleType())) / n).alias("avg_lines"),
            F.count("customer_country").cast(LongType()).alias("nb_orders_with_country"),
            n.alias("_rows"),
        )
        .filter(F.col("_rows") > 0)
        .drop("_rows")
    )


def daily_revenue(rows: DataFrame) -> DataFrame:
    """Revenue and order rows per order date, ascending; days without orders are absent."""
    return (
        rows.filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            sum_or_zero(F.col("total_amount")).alias("revenue"),
            F.count("order_id").cast(LongType()).alias("nb"),
        )
        .orderBy("order_date")
    )


def status_distribution(rows: DataFrame) -> DataFrame:
    """Rows per status and their share of all rows with a status, most frequent first."""
    counts = (
        rows.filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).cast(LongType()).alias("count"))
    )
    # One row per distinct status: the share's total is a window over that small result.
    with_share = counts.withColumn(
        "share", F.col("count").cast(DoubleType()) / F.sum("count").over(Window.partitionBy())
    )
    return small_ranked(with_share, [F.desc("count"), F.asc("status")]).select(
        "position", "status", "count", "share"
    )


def _revenue_by(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            sum_or_zero(F.col("total_amount")).alias("revenue"),
            F.count("order_id").cast(LongType()).alias("nb_orders"),
        )
    )


def revenue_by_country(rows: DataFrame) -> DataFrame:
    """Revenue and order rows per country, highest revenue first."""
    return small_ranked(
        _revenue_by(rows, "customer_country"),
        [F.desc("revenue"), F.asc("customer_country")],
    )


def revenue_by_segment(rows: DataFrame) -> DataFrame:
    """Revenue and order rows per segment (exact text)."""
    return _revenue_by(rows, "customer_segment")


def revenue_by_segment_long(by_segment: DataFrame) -> DataFrame:
    """One row per (segment, metric) for a grouped bar chart."""
    wide = by_segment.select(
        "customer_segment",
        F.col("revenue").cast(DoubleType()).alias("revenue"),
        F.col("nb_orders").cast(DoubleType()).alias("nb_orders"),
    )
    return wide.unpivot("customer_segment", ["revenue", "nb_orders"], "metric", "value")


def dimension_values(mart: DataFrame) -> DataFrame:
    """Distinct non-null filter options per dimension, numbered in binary string order.

    One scan: the three columns are unpivoted into (dimension, value) pairs
    and de-duplicated together.
    """
    pairs = (
        mart.select(*DIMENSIONS)
        .unpivot([], list(DIMENSIONS), "dimension", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("dimension").orderBy("value")
    return pairs.withColumn("position", F.row_number().over(w).cast(IntegerType())).orderBy(
        "dimension", "position"
    )


def date_bounds(mart: DataFrame) -> DataFrame:
    """Least and greatest order date; both null when there is none."""
    return mart.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def order_detail(rows: DataFrame) -> DataFrame:
    """Every filtered row numbered newest first, ties by order id then the other keys.

    The list grows with the data, so it is numbered with the distributed
    ranking rather than a single-task window.
    """
    order = [
        F.col("order_date").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("customer_country").asc_nulls_last(),
        F.col("customer_segment").asc_nulls_last(),
    ]
    cols = ["order_id", "order_date", "status", "customer_country", "customer_segment", "nb_products", "total_amount"]
    return ranked(rows.select(*cols).withColumn("total_amount", F.col("total_amount").cast(MONEY_SUM)), order)


def _panel(figures: DataFrame, panel: str, item: Column, metrics: Sequence[str]) -> DataFrame:
    """A result as one row per item and metric."""
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast(DoubleType()).alias("value")) for m in metrics])
    return figures.select(F.lit(panel).alias("panel"), item.cast("string").alias("item"), F.inline(values))


def refresh(rows: DataFrame, category_mart: DataFrame) -> DataFrame:
    """Every panel's figures as (panel, item, metric, value), from the filtered order mart and the category mart.

    Nothing at all when no order passes the filters.
    """
    kpis = kpi_summary(rows)
    return reduce(DataFrame.unionByName, [
        _panel(kpis, "kpi", F.lit("all"), kpis.columns),
        _panel(daily_revenue(rows), "daily", F.col("order_date"), ["revenue", "nb"]),
        _panel(status_distribution(rows), "status", F.col("status"), ["count", "share"]),
        _panel(revenue_by_country(rows), "country", F.col("customer_country"), ["revenue", "nb_orders"]),
        _panel(revenue_by_segment(rows), "segment", F.col("customer_segment"), ["revenue", "nb_orders"]),
        _panel(category_mart.where(rows.exists()), "category", F.col("product_category"), ["nb_orders", "total_revenue"]),
    ])
