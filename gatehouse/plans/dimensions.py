"""Changed customers and products: find them between two full extracts and bring the stored marts up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.plans import retail
from gatehouse.plans.incremental import IncrementalCategoryMart, IncrementalOrderMart

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def changed_keys(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """(id, change, n_before, n_after) for each non-null key whose set of distinct rows differs.

    Both extracts have the same columns. Nulls are equal, and neither order nor repeats of rows matter.
    One grouping of both extracts' rows and one by key do it, without a join.
    """
    side = lambda rows, now: rows.select(*current.columns, F.lit(not now).alias("_before"), F.lit(now).alias("_after"))
    both = side(previous, False).unionByName(side(current, True)).where(F.col(key).isNotNull())
    rows = both.groupBy(*current.columns).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    keys = rows.groupBy(F.col(key).alias("id")).agg(
        F.count_if("_before").alias("n_before"), F.count_if("_after").alias("n_after"), F.max(F.col("_before") != F.col("_after")).alias("differs")
    )
    change = F.when(F.col("n_before") == 0, ADDED).when(F.col("n_after") == 0, REMOVED).otherwise(CHANGED)
    return keys.where("differs").select("id", change.alias("change"), "n_before", "n_after")


class MartRefresh:
    """Both marts over landed orders and lines, kept in step with the customer and product extracts."""

    def __init__(self, warehouse, customers: DataFrame, products: DataFrame):
        self.customers, self.products = customers, products
        self.orders = IncrementalOrderMart(warehouse, *self._typed(customers, products))
        self.categories = IncrementalCategoryMart(warehouse, self.orders.products, self.orders.lines_log)

    @staticmethod
    def _typed(customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
        return retail.typed(customers.distinct(), "customers"), retail.typed(products.distinct(), "products")

    def run(self, orders: DataFrame, lines: DataFrame) -> None:
        """Take in what landed since the last run."""
        self.orders.run(orders, lines)
        self.categories.run(lines)

    def landed(self) -> tuple[DataFrame | None, DataFrame | None]:
        """The distinct orders and lines taken in so far; None without any."""
        return self.orders.orders_log.read(), self.orders.lines_log.read()

    def refresh(self, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Use new extracts: recompute what changed customers and products touch; returns both lists of changes.

        An order's row depends on its customer's attributes and on how many product rows each of its
        lines meets, a category's total on its products' rows. All else is taken over as stored.
        """
        changes = changed_keys(self.customers, customers, "customer_id"), changed_keys(self.products, products, "product_id")
        new_customers, new_products = self._typed(customers, products)
        # A line counts once without a product row as with one.
        recounted = changes[1].where(F.greatest("n_before", F.lit(1)) != F.greatest("n_after", F.lit(1)))
        self.orders.refresh(new_customers, new_products, changes[0].select("id"), recounted.select("id"))
        self.categories.refresh_products(new_products, changes[1].select("id"))
        self.customers, self.products = customers, products
        return changes


def with_fact_rows(changes: DataFrame, facts: DataFrame | None, key: str) -> DataFrame:
    """Add ``fact_rows``: how many rows of ``facts``, which are distinct, refer to each changed id."""
    if facts is None:
        return changes.withColumn("fact_rows", F.lit(0).cast("long"))
    counts = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count("*").alias("fact_rows"))
    return changes.join(counts, "id", "left").fillna(0, ["fact_rows"])
