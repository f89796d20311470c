"""Diagnostic reports over the sources and marts: reconciliation, orphans,
conflicting versions, late arrivals, top products, approximate counts,
and row-level rule breaks for quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from gatehouse.functions.columns import (
    MONEY_SUM,
    as_text,
    exact_sum,
    finite_number,
    line_total,
    sum_or_zero,
    to_money,
)
from gatehouse.functions.ordering import small_ranked
from gatehouse.operators.clean import drop_duplicate_rows
from gatehouse.operators.quality import Rule


def _metric_row(name: str, value) -> DataFrame:
    return value.select(F.lit(name).alias("metric"), F.col("v").cast(MONEY_SUM).alias("v"))


def mart_reconciliation(
    order_mart: DataFrame,
    category_mart: DataFrame,
    enriched_items: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Revenue of each mart, their difference, and revenue from lines with no order.

    The three sums are one-row aggregates; they are stacked as (metric, value)
    rows and folded into one row by a final aggregate, with no cross join.
    """
    order_keys = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    unmatched = enriched_items.join(order_keys, "order_id", "left_anti")
    parts = (
        _metric_row("orders", order_mart.agg(F.sum("total_amount").alias("v")))
        .unionByName(_metric_row("categories", category_mart.agg(F.sum("total_revenue").alias("v"))))
        .unionByName(_metric_row("unmatched", unmatched.agg(F.sum("total_price").alias("v"))))
    )
    zero = F.lit(0).cast(MONEY_SUM)

    def pick(name: str):
        return F.coalesce(F.sum(F.when(F.col("metric") == name, F.col("v"))), zero).cast(MONEY_SUM)

    wide = parts.agg(
        pick("orders").alias("orders_mart_revenue"),
        pick("categories").alias("category_mart_revenue"),
        pick("unmatched").alias("unmatched_line_revenue"),
    )
    return wide.select(
        "orders_mart_revenue",
        "category_mart_revenue",
        (F.col("category_mart_revenue") - F.col("orders_mart_revenue")).cast(MONEY_SUM).alias("difference"),
        "unmatched_line_revenue",
    )


def orphan_keys(relation: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows (distinct) with a null key, and with a key no parent row has."""
    rows = drop_duplicate_rows(child)
    parents = (
        parent.select(F.col(parent_key).alias(key))
        .filter(F.col(key).isNotNull())
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    joined = rows.select(key).join(parents, key, "left")
    k = F.col(key)
    orphan = k.isNotNull() & F.col("_matched").isNull()
    return joined.agg(
        F.lit(relation).alias("relation"),
        F.count(F.lit(1)).cast(LongType()).alias("child_rows"),
        F.count_if(k.isNull()).cast(LongType()).alias("null_rows"),
        F.count_if(orphan).cast(LongType()).alias("orphan_rows"),
        F.count_distinct(F.when(orphan, k)).cast(LongType()).alias("orphan_values"),
    )


def orphan_key_report(orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Null and orphan foreign keys for orders->customers, lines->orders, lines->products."""
    return (
        orphan_keys("orders.customer_id", orders, "customer_id", customers, "customer_id")
        .unionByName(orphan_keys("lines.order_id", lines, "order_id", orders, "order_id"))
        .unionByName(orphan_keys("lines.product_id", lines, "product_id", products, "product_id"))
    )


def empty_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct non-null order ids that no line refers to."""
    ids = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return ids.join(lines.select("order_id"), "order_id", "left_anti")


def conflicting_key_rows(orders: DataFrame) -> DataFrame:
    """Order ids carried by two or more distinct rows, with their landing span and statuses."""
    rows = drop_duplicate_rows(orders).filter(F.col("order_id").isNotNull())
    return (
        rows.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            (F.count_distinct("status") + F.max(F.col("status").isNull().cast(IntegerType())))
            .cast(LongType())
            .alias("n_statuses"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def late_arrival_report(orders: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per order month: rows, rows landing more than ``max_delay_days`` late, and the worst delay."""
    rows = drop_duplicate_rows(orders).filter(F.col("order_date").isNotNull())
    delay = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    return (
        rows.select(F.trunc("order_date", "month").alias("order_month"), delay.alias("delay"))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("n_rows"),
            F.count_if(F.col("delay") > max_delay_days).cast(LongType()).alias("n_late"),
            F.max("delay").cast(IntegerType()).alias("max_delay"),
        )
    )


def top_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue, over distinct lines.

    Partial aggregation before the shuffle keeps the busiest product to one
    row per task; the top ``k`` is a distributed take-ordered.
    """
    rows = drop_duplicate_rows(lines).filter(F.col("product_id").isNotNull())
    price = to_money(F.col("unit_price"), rows.schema["unit_price"].dataType)
    per_product = rows.groupBy("product_id").agg(
        sum_or_zero(line_total(F.col("quantity"), price)).alias("revenue"),
        F.count(F.lit(1)).cast(LongType()).alias("n_lines"),
    )
    top = per_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    return small_ranked(top, [F.desc("revenue"), F.asc("product_id")])


#: Buckets of a distinct-count sketch, as a power of two: a standard error below 1 %.
SKETCH_BITS = 14


def approx_distinct_by(df: DataFrame, group: str, column: str) -> DataFrame:
    """Distinct non-null ``column`` values per ``group``, estimated by a HyperLogLog sketch.

    Every group is counted the same way, in one pass with partial sketches.
    The null group is a group like any other.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))
    return df.groupBy(group).agg(F.coalesce(sketch, F.lit(0)).cast(LongType()).alias("n_distinct"))


def approx_orders_by_category(enriched_items: DataFrame) -> DataFrame:
    """Per category: approximate distinct orders and exact revenue."""
    revenue = enriched_items.groupBy("product_category").agg(exact_sum(F.col("total_price")).alias("total_revenue"))
    orders = approx_distinct_by(enriched_items, "product_category", "order_id").withColumnRenamed(
        "product_category", "_c"
    )
    joined = revenue.join(orders, revenue["product_category"].eqNullSafe(orders["_c"]))
    return joined.select("product_category", F.col("n_distinct").alias("nb_orders_approx"), "total_revenue")


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a column; each value is one of the column's values.

    Rank error is at most n/accuracy. No row when the column has no value.
    """
    qs = list(quantiles)
    col_type = df.schema[column].dataType
    agg = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    pairs = agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v")))
    )
    return pairs.select(
        F.col("col.q").cast(DoubleType()).alias("q"), F.col("col.v").cast(col_type).alias("value")
    ).filter(F.col("value").isNotNull())


def approx_daily_customers(orders: DataFrame) -> DataFrame:
    """Per order date: exact distinct orders and approximate distinct customers.

    The exact and the approximate count are separate aggregates joined on
    the date (one row per day each). In one aggregate Spark would expand
    every row for the exact distinct and carry the wide HyperLogLog buffer
    through that expansion, which costs far more than a second scan of two
    columns.
    """
    dated = orders.filter(F.col("order_date").isNotNull())
    exact = dated.groupBy("order_date").agg(F.count_distinct("order_id").cast(LongType()).alias("n_orders"))
    approx = approx_distinct_by(dated, "order_date", "customer_id").withColumnRenamed(
        "n_distinct", "customers_approx"
    )
    return exact.join(approx, "order_date")


def breaks_rule(rows: DataFrame, rule: Rule, warnings: bool = False) -> Column:
    """Whether a row breaks a row-level rule: a missing or invalid value, or a number below the fail limit.

    With ``warnings``, a number below the warn limit counts too. A rule without its column, list or
    limit breaks no row, and neither does a rule of another kind.
    """
    if rule.column_name not in rows.columns:
        return F.lit(False)
    c = F.col(rule.column_name)
    if rule.kind == "missing_count":
        return c.isNull()
    if rule.kind == "invalid_count" and rule.allowed_values:
        return c.isNotNull() & ~as_text(c).isin(list(rule.allowed_values))
    limits = [x for x in (rule.fail_below, rule.warn_below if warnings else None) if x is not None]
    if rule.kind == "min" and limits:
        number = finite_number(c, rows.schema[rule.column_name].dataType)
        return F.coalesce(number < F.lit(float(max(limits))), F.lit(False))
    return F.lit(False)


def _named_breaks(breaks: Sequence[tuple[str, Column]]) -> Column:
    """The names whose condition holds, in the given order."""
    if not breaks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in breaks]))


def mark_rule_breaks(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reasons``: names of the row-level blocking rules each row breaks, in check order.

    Row-level rules are missing counts (the column is null) and minimums with
    a fail limit (the value parses as a number below it). Warn-only limits do
    not count.
    """
    ordered = sorted((r for r in rules if r.kind in ("missing_count", "min")), key=lambda r: r.check_no)
    return rows.withColumn("reasons", _named_breaks([(r.name, breaks_rule(rows, r)) for r in ordered]))


def mark_all_breaks(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reasons`` as :func:`mark_rule_breaks` does, for invalid and repeated values too.

    Every row of a value that occurs twice or more breaks the duplicate rule, null being a value.
    Repeated values are counted with partial aggregates and joined back, so a value that many rows
    share is one row on its side of the join.
    """
    ordered = sorted(rules, key=lambda r: r.check_no)
    marked, breaks = rows, []
    for i, rule in enumerate(ordered):
        keys = [c for c in rule.key_columns if c in rows.columns]
        if rule.kind == "duplicate_count" and keys and keys == list(rule.key_columns):
            counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            repeated = counts.select(*[F.col(c).alias(f"_{i}_{c}") for c in keys], F.lit(True).alias(f"_repeated_{i}"))
            same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{i}_{c}")) for c in keys])
            marked = marked.join(repeated, same, "left")
            breaks.append((rule.name, F.col(f"_repeated_{i}")))
        else:
            breaks.append((rule.name, breaks_rule(rows, rule)))
    return marked.withColumn("reasons", _named_breaks(breaks)).select(*rows.columns, "reasons")


def conflicting_line_rows(lines: DataFrame) -> DataFrame:
    """Item ids carried by two or more distinct line rows, with their landing span.

    Such lines are re-sent corrections that exact-duplicate removal keeps,
    so both versions reach the marts unless an upsert picks the latest.
    """
    rows = drop_duplicate_rows(lines).filter(F.col("item_id").isNotNull())
    return (
        rows.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            (F.count_distinct("quantity") + F.max(F.col("quantity").isNull().cast(IntegerType())))
            .cast(LongType())
            .alias("n_quantities"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def category_revenue_by_month(orders: DataFrame, enriched_items: DataFrame) -> DataFrame:
    """Line revenue and distinct orders per order month and product category.

    Only lines whose order exists count, once each however often the order's
    row was sent. Where versions of an order disagree, its earliest month
    counts; the month is null if no version has a date.
    """
    months = orders.groupBy("order_id").agg(F.trunc(F.min("order_date"), "month").alias("order_month"))
    items = enriched_items.select("order_id", "product_category", "total_price")
    return months.join(items, "order_id").groupBy("order_month", "product_category").agg(
        F.count_distinct("order_id").cast(LongType()).alias("nb_orders"),
        exact_sum(F.col("total_price")).alias("revenue"),
    )
