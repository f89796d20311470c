"""The category mart as it stood at the end of each quarter, for comparison with earlier figures."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gatehouse.functions.columns import MONEY_SUM
from gatehouse.operators.enrich import lookup_join, with_line_total
from gatehouse.plans import retail
from gatehouse.session import dataset_root
from gatehouse.sources.warehouse import Warehouse

LAYER = "quarterly_marts"
SCHEMA = "version_quarter date, product_category string, nb_orders bigint, total_revenue decimal(38,2)"


def quarterly_changes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """What the lines that landed in each quarter add to each category.

    An order counts in the quarter in which its first line of a category landed, so sums up to a quarter
    give the distinct orders until then. Lines are summed per order first: the window then holds one row
    per quarter, however many lines an order (or no order) has.
    """
    landed = lines.where("loaded_at IS NOT NULL").select(
        "order_id", "product_id", "quantity", "unit_price", F.trunc(F.to_date("loaded_at"), "quarter").alias("quarter")
    )
    items = lookup_join(with_line_total(landed), products, "product_id", {"category": "product_category"})
    per_order = items.groupBy("product_category", "order_id", "quarter").agg(F.sum("total_price").cast(MONEY_SUM).alias("revenue"))
    first = F.min("quarter").over(Window.partitionBy("product_category", "order_id"))
    return per_order.withColumn("first", first).groupBy("product_category", "quarter").agg(
        F.count_if(F.col("order_id").isNotNull() & (F.col("quarter") == F.col("first"))).alias("new_orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def mart_until(changes: DataFrame, quarter: date) -> DataFrame:
    """The category mart over all that landed up to the end of a quarter."""
    return changes.where(F.col("quarter") <= F.lit(quarter)).groupBy("product_category").agg(
        F.sum("new_orders").cast(LongType()).alias("nb_orders"), F.sum("revenue").cast(MONEY_SUM).alias("total_revenue")
    ).select(F.lit(quarter).alias("version_quarter"), "product_category", "nb_orders", "total_revenue")


def _quarters(first: date, last: date) -> Iterator[date]:
    while first <= last:
        yield first
        first = date(first.year + first.month // 10, (first.month + 2) % 12 + 1, 1)


def publish_quarters(warehouse: Warehouse, lines: DataFrame, products: DataFrame, keep: int) -> DataFrame:
    """Publish the mart of every quarter since the last one published; all rows of the ``keep`` newest versions.

    The last published quarter is published again if more has landed in it. The lines are read once;
    each version is a sum over the quarters' changes. A stopped run leaves all committed versions
    readable, and the next one goes on after them.
    """
    spark = warehouse.spark
    warehouse.replace(LAYER, "changes", quarterly_changes(lines, products))
    changes = warehouse.read(LAYER, "changes")
    first, last = changes.agg(F.min("quarter"), F.max("quarter")).first()
    published = warehouse.retained(LAYER, 1)
    if published:
        first = date.fromisoformat(published[-1].mark)
    for quarter in _quarters(first, last) if last else ():
        mart = mart_until(changes, quarter)
        if published and quarter == first and _same_rows(mart, _stored(warehouse, published)):
            continue
        warehouse.replace_versioned(LAYER, {retail.MART_CATEGORIES: mart.coalesce(1)}, mark=quarter.isoformat())
        warehouse.expire(LAYER, keep)
    kept = warehouse.retained(LAYER, keep)
    return _stored(warehouse, kept) if kept else spark.createDataFrame([], SCHEMA)


def _stored(warehouse: Warehouse, commits: list) -> DataFrame:
    paths = [warehouse.version_path(LAYER, c.version, retail.MART_CATEGORIES) for c in commits]
    return warehouse.spark.read.schema(SCHEMA).parquet(*paths)


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def retained_mart_versions(spark: SparkSession, source_dir: str, keep: int = 8) -> DataFrame:
    """Publish the category mart for every quarter in which lines landed or could have; the versions kept."""
    inputs = retail.source_inputs(spark, source_dir)
    warehouse = Warehouse(spark, dataset_root(spark, source_dir, "retained_mart_versions"))
    return publish_quarters(warehouse, inputs.lines, inputs.products, keep)
