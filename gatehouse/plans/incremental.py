"""Incremental loads: rows that landed since the last run update stored tables.

A landing log keeps each source's rows as they came, in the order of
``loaded_at``, so that a reader of some days skips the rest. A run appends every row not seen before: those
landed after the newest stored one, and those of the same instant that aren't
stored yet. So rows are picked up whenever they land, later the same day too,
and a run with nothing new writes nothing. Marts follow from the log and note the
last log version they have included; upserts merge new rows into a stored table of
current rows. Large targets are split into partitions, and a run replaces only those
it touches. A run stopped anywhere is finished or repeated by the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from gatehouse.functions.columns import MONEY_SUM, sum_or_zero
from gatehouse.operators import rollup
from gatehouse.operators.clean import drop_duplicate_rows
from gatehouse.operators.enrich import order_items_enriched, orders_enriched
from gatehouse.operators.marts import mart_orders_summary
from gatehouse.plans import retail
from gatehouse.session import dataset_root, ensure_checkpoint_dir
from gatehouse.sources.files import CUSTOMERS, LINES, ORDERS, PRODUCTS, read_source
from gatehouse.sources import fs
from gatehouse.sources.warehouse import Commit, Warehouse


class VersionedState:
    """Committed versions of one job's tables; the commit log is read once, then kept in memory."""

    def __init__(self, warehouse: Warehouse, layer: str):
        self.w, self.layer = warehouse, layer
        self._commits: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        if self._commits is None:
            self._commits = self.w.commits(self.layer)
        return self._commits

    def latest(self) -> Commit | None:
        return self.commits()[-1] if self.commits() else None

    def mark(self) -> str | None:
        return self.latest().mark if self.latest() else None

    def read(self, name: str) -> DataFrame | None:
        """A table as its newest commit left it."""
        commit = self.latest()
        if commit is None or name not in commit.tables:
            return None
        return self.w.spark.read.parquet(self.w.version_path(self.layer, commit.version, name))

    def read_newest(self, name: str) -> DataFrame | None:
        """A table as the newest commit that holds it left it."""
        commit = next((c for c in reversed(self.commits()) if name in c.tables), None)
        return None if commit is None else self.w.spark.read.parquet(self.w.version_path(self.layer, commit.version, name))

    def read_all(self, name: str, after: str | None = None, until: str | None = None) -> DataFrame | None:
        """The rows that all commits added to a growing table, or those after and up to some versions."""
        versions = [c.version for c in self.commits() if name in c.tables]
        if until in versions:
            versions = versions[: versions.index(until) + 1]
        if after in versions:
            versions = versions[versions.index(after) + 1 :]
        if not versions:
            return None
        return self.w.spark.read.parquet(*[self.w.version_path(self.layer, v, name) for v in versions])

    def commit(self, tables: dict[str, DataFrame], mark: str | None) -> Commit:
        self.commits().append(self.w.replace_versioned(self.layer, tables, mark=mark))
        return self.commits()[-1]

    def commit_written(self, version: str, tables: list[str], mark: str | None) -> Commit:
        """Make a version whose tables were written by the caller visible."""
        self.commits().append(self.w.commit(self.layer, version, tables, mark=mark))
        return self.commits()[-1]


# -- landing logs ---------------------------------------------------------------------------

class LandingLog:
    """Distinct landed rows of one source; each run adds its own as a version, by landing time."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.state = VersionedState(warehouse, f"landed_{name}")

    def version(self) -> str | None:
        return self.state.latest().version if self.state.latest() else None

    def read(self, after: str | None = None, until: str | None = None) -> DataFrame | None:
        return self.state.read_all(self.name, after, until)

    def append_new(self, landed: DataFrame) -> bool:
        """Store the rows of ``landed`` that aren't in the log; False if there are none."""
        mark = self.state.mark()
        rows = landed
        if mark is not None:
            since = F.lit(mark).cast("timestamp_ntz")
            rows = rows.where(F.col("loaded_at").cast("timestamp_ntz") >= since)
            known = self.read().where(F.col("loaded_at").cast("timestamp_ntz") == since)
            same = [rows[c].eqNullSafe(known[c]) for c in landed.columns]
            rows = rows.join(known, reduce(Column.__and__, same), "left_anti")
        newest = rows.agg(F.date_format(F.max(F.col("loaded_at").cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        if newest is None:
            return False
        self.state.commit({self.name: distinct_by_time(rows)}, newest)
        return True


def distinct_by_time(rows: DataFrame) -> DataFrame:
    """Distinct rows in the order of ``loaded_at``. Equal rows land together, so the shuffle that sorts also brings them together."""
    return drop_duplicate_rows(rows.repartitionByRange("loaded_at")).sortWithinPartitions("loaded_at")


# -- upsert to the latest version per key ------------------------------------------------

def latest_per_key(rows: DataFrame, key: str, tie_break: Sequence[str], time_column: str = "loaded_at") -> DataFrame:
    """One row per non-null key: greatest ``time_column``, ties to the least ``tie_break`` values (nulls first)."""
    others = [c for c in rows.columns if c not in (key, time_column, *tie_break)]
    newest_first = -F.unix_micros(F.col(time_column).cast(TimestampType()))
    packed = F.struct(
        newest_first.alias("_t"),
        *[F.col(c) for c in tie_break],
        *[F.col(c) for c in others],
        F.col(time_column),
    )
    best = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [*tie_break, *others, time_column]]).select(
        *rows.columns
    )


class PartitionedTable:
    """A stored table split by the integer column ``part``; a write replaces the partitions it has rows for.

    The new partitions are first written and committed apart, then Spark's dynamic partition overwrite
    puts them in place. If a run stops in between, the next one puts the same partitions in place again,
    so no row is lost. A partition can't be emptied.
    """

    def __init__(self, state: VersionedState, name: str, part: str):
        self.state, self.staged, self.part = state, f"{name}_staged", part
        self.spark, self.path = state.w.spark, state.w.path(state.layer, name)
        latest = state.latest()
        if latest and self.staged in latest.tables:
            self._put_in_place(latest)

    def read(self, parts: DataFrame | None = None) -> DataFrame | None:
        """All rows, or those of the partitions that ``parts`` (one column) lists; None before the first write."""
        if self.state.latest() is None:
            return None
        rows = self.spark.read.parquet(self.path)
        if parts is None:
            return rows
        # A table has few partitions next to its rows, and their numbers prune the scan.
        return rows.where(F.col(self.part).isin([r[0] for r in parts.distinct().collect()]))

    def write(self, rows: DataFrame, mark: str | None, beside: Callable[[DataFrame], dict[str, DataFrame]] | None = None) -> None:
        """Replace partitions; tables that ``beside`` derives from the written rows are committed with them."""
        w, layer, version = self.state.w, self.state.layer, self.state.w.new_version()
        w.write_version(layer, version, self.staged, rows)
        more = beside(self.spark.read.parquet(w.version_path(layer, version, self.staged))) if beside else {}
        for name, table in more.items():
            w.write_version(layer, version, name, table)
        commits = self.state.commits()
        commits.append(w.commit(layer, version, [self.staged, *more], mark=mark))
        staged = commits[-1]
        self._put_in_place(staged)
        fs.delete(self.spark, self.state.w.version_path(self.state.layer, staged.version, self.staged))

    def _put_in_place(self, staged: Commit) -> None:
        rows = self.state.read(self.staged).repartition(self.part)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.part).parquet(self.path)
        self.state.commit_written(staged.version, [], staged.mark)


class UpsertLatest:
    """A stored table with the latest landed version of each key.

    It is split by ranges of ``range_size`` keys: new keys are mostly high ones, so a run replaces the
    last ranges and those of corrected keys. Merging the same rows again changes nothing.
    """

    PART = "key_range"

    def __init__(self, warehouse: Warehouse, name: str, key: str, tie_break: Sequence[str], range_size: int = 10_000_000):
        self.state = VersionedState(warehouse, f"latest_{name}")
        self.table = PartitionedTable(self.state, name, self.PART)
        self.key, self.tie_break, self.range_size = key, list(tie_break), range_size

    def run(self, landed: DataFrame) -> DataFrame:
        """Merge what landed since the last run; the current table."""
        time = F.col("loaded_at").cast("timestamp_ntz")
        new = landed.where(F.col(self.key).isNotNull())
        if self.state.mark() is not None:
            new = new.where(time >= F.lit(self.state.mark()).cast("timestamp_ntz"))
        newest = new.agg(F.date_format(F.max(time), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        if newest is not None:
            new = new.withColumn(self.PART, F.floor(F.col(self.key) / self.range_size).cast("int"))
            stored = self.table.read(new.select(self.PART))
            rows = new if stored is None else stored.unionByName(new)
            self.table.write(latest_per_key(rows, self.key, self.tie_break), newest)
        current = self.table.read()
        return landed.limit(0) if current is None else current.select(*landed.columns)


def _warehouse(spark: SparkSession, source_dir: str, scope: str) -> Warehouse:
    return Warehouse(spark, dataset_root(spark, source_dir, scope))


def orders_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order table: the most recently landed version of each order."""
    landed = read_source(spark, source_dir, ORDERS)
    return UpsertLatest(_warehouse(spark, source_dir, "orders_upsert_latest"), "orders", "order_id", ["status", "store_id", "customer_id", "order_date"]).run(landed)


def lines_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current line table: the most recently landed version of each line."""
    landed = read_source(spark, source_dir, LINES)
    return UpsertLatest(_warehouse(spark, source_dir, "lines_upsert_latest"), "lines", "item_id", ["quantity", "unit_price", "order_id", "product_id"]).run(landed)


def incremental_line_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly landed order lines to the stored ones, skipping exact repeats."""
    landed = read_source(spark, source_dir, LINES)
    log = LandingLog(_warehouse(spark, source_dir, "incremental_line_load"), "order_lines")
    log.append_new(landed)
    stored = log.read()
    return stored.select(*landed.columns) if stored is not None else landed.limit(0)


# -- incremental marts ---------------------------------------------------------------------------

MONTH_KEY = "order_month_key"


def _month_key(order_date: Column) -> Column:
    """The order month as a number (202401), or 0 for a null order date."""
    return F.coalesce(F.year(order_date) * 100 + F.month(order_date), F.lit(0))


class IncrementalOrderMart:
    """The order mart kept current by recomputing only the orders a run touches.

    The stored mart is split by order month. Mart rows only accumulate (every landed order row stays in
    the mart), so the rows a run changes all lie in the order months of the rows it recomputes: the run
    replaces those months and leaves the others. A late line rewrites its order's month, not the whole mart.
    """

    def __init__(self, warehouse: Warehouse, customers: DataFrame, products: DataFrame):
        self.orders_log = LandingLog(warehouse, "mart_orders")
        self.lines_log = LandingLog(warehouse, "mart_lines")
        self.customers, self.products = customers, products
        self.state = VersionedState(warehouse, "incremental_order_mart")
        self.table = PartitionedTable(self.state, retail.MART_ORDERS, MONTH_KEY)

    def current(self) -> DataFrame | None:
        mart = self.table.read()
        return None if mart is None else mart.drop(MONTH_KEY)

    def run(self, landed_orders: DataFrame, landed_lines: DataFrame) -> None:
        """Take in what landed since the last run and recompute the orders it touches."""
        self.orders_log.append_new(landed_orders)
        self.lines_log.append_new(landed_lines)
        done = (self.state.mark() or "|").split("|")
        new = [log.read(after or None) for log, after in ((self.orders_log, done[0]), (self.lines_log, done[1]))]
        mark = f"{self.orders_log.version() or ''}|{self.lines_log.version() or ''}"
        keys = [rows.select("order_id") for rows in new if rows is not None]
        if keys and mark != self.state.mark():
            self.recompute(None if self.state.latest() is None else reduce(DataFrame.unionByName, keys), mark)

    def refresh(self, customers: DataFrame, products: DataFrame, changed_customers: DataFrame, changed_products: DataFrame) -> None:
        """Use new customer and product rows and recompute the orders of the changed ones (id)."""
        self.customers, self.products = customers, products
        touched = []
        for log, raw_table, key, changed in ((self.orders_log, "orders", "customer_id", changed_customers), (self.lines_log, "order_items", "product_id", changed_products)):
            rows = log.read()
            if rows is not None:
                rows = retail.typed(rows, raw_table)
                touched.append(rows.join(changed, rows[key] == changed["id"], "left_semi").select("order_id"))
        if touched:
            self.recompute(reduce(DataFrame.unionByName, touched))

    def recompute(self, order_ids: DataFrame | None, mark: str | None = None) -> None:
        """Bring the mart rows of some orders (order_id, null for those without one) up to date; None builds the first mart, of all."""
        touched = None
        if order_ids is not None:
            # Several steps ask for these orders; finding them takes a pass over the logs.
            ensure_checkpoint_dir(order_ids.sparkSession)
            touched = order_ids.select(F.col("order_id").cast("long").alias("_k")).distinct().checkpoint()
        all_orders, all_lines = self.orders_log.read(), self.lines_log.read()
        if all_orders is None:
            return
        orders = retail.typed(all_orders, "orders")
        if touched is not None:
            orders = orders.join(touched, orders["order_id"].eqNullSafe(touched["_k"]), "left_semi")
        if all_lines is None:
            all_lines = orders.sparkSession.createDataFrame([], retail.schema("order_items"))
        lines = retail.typed(all_lines, "order_items")
        if touched is not None:
            lines = lines.join(touched, lines["order_id"] == touched["_k"], "left_semi")
        fresh = mart_orders_summary(orders_enriched(orders, self.customers), order_items_enriched(lines, self.products))
        fresh = fresh.withColumn(MONTH_KEY, _month_key(F.col("order_date")))
        # Which months are touched follows from the orders alone.
        previous = self.table.read(orders.select(_month_key(F.col("order_date"))))
        if previous is not None:
            kept = previous.join(touched, previous["order_id"].eqNullSafe(touched["_k"]), "left_anti")
            fresh = kept.unionByName(fresh)
        self._write(fresh, previous, touched, mark or self.state.mark())

    def _write(self, months: DataFrame, previous: DataFrame | None, touched: DataFrame | None, mark: str | None) -> None:
        """Store the new rows of whole months, which replace the ``previous`` ones; ``touched`` lists the orders (_k) that may differ (None: all)."""
        self.table.write(months, mark)


class OrderMartWithRollup(IncrementalOrderMart):
    """The incremental order mart with dashboard figures for every choice of filters.

    Both are committed together. A run changes the figures only by what its touched orders added before
    and add now, so it reads no other orders for them.
    """

    ROLLUP = "dashboard_totals"

    def totals(self) -> DataFrame | None:
        return self.state.read_newest(self.ROLLUP)

    def _write(self, months: DataFrame, previous: DataFrame | None, touched: DataFrame | None, mark: str | None) -> None:
        of_touched = lambda rows: rows.join(touched, rows["order_id"].eqNullSafe(touched["_k"]), "left_semi")
        stored = self.totals()
        if stored is None and previous is not None:  # A mart stored without the rollup until now.
            stored = rollup.choice_totals(self.table.read())

        def totals(written: DataFrame) -> dict[str, DataFrame]:
            if stored is None:
                return {self.ROLLUP: rollup.choice_totals(written)}
            return {self.ROLLUP: rollup.updated_totals(stored, of_touched(previous), of_touched(written))}

        self.table.write(months, mark, totals)


def incremental_order_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored order mart up to date with what has landed; the mart."""
    orders = read_source(spark, source_dir, ORDERS)
    lines = read_source(spark, source_dir, LINES)
    customers = retail.typed(drop_duplicate_rows(read_source(spark, source_dir, CUSTOMERS)), "customers")
    products = retail.typed(drop_duplicate_rows(read_source(spark, source_dir, PRODUCTS)), "products")
    mart = IncrementalOrderMart(_warehouse(spark, source_dir, "incremental_order_mart"), customers, products)
    mart.run(orders, lines)
    current = mart.current()
    return current if current is not None else mart_orders_summary(
        orders_enriched(retail.typed(orders.limit(0), "orders"), customers),
        order_items_enriched(retail.typed(lines.limit(0), "order_items"), products),
    )


TOTALS = "category_totals"


def category_totals(items: DataFrame) -> DataFrame:
    """Per category of enriched lines: distinct orders, lines, priced lines and revenue (0 without any)."""
    return items.groupBy("product_category").agg(
        F.count_distinct("order_id").alias("nb_orders"),
        F.count("*").alias("n_lines"),
        F.count("total_price").alias("n_priced"),
        sum_or_zero(F.col("total_price")).alias("revenue"),
    )


def _added(totals: list[DataFrame]) -> DataFrame:
    """Totals summed per category; those of categories without lines are dropped."""
    summed = reduce(DataFrame.unionByName, totals).groupBy("product_category")
    whole = [F.sum(c).alias(c) for c in ("nb_orders", "n_lines", "n_priced")]
    return summed.agg(*whole, F.sum("revenue").cast(MONEY_SUM).alias("revenue")).where("n_lines > 0")


def _negative(totals: DataFrame) -> DataFrame:
    return totals.select("product_category", *[(-F.col(c)).alias(c) for c in ("nb_orders", "n_lines", "n_priced", "revenue")])


class IncrementalCategoryMart:
    """The category mart kept current from the orders that a change touches.

    Distinct order counts don't add up over batches of lines, but they do over sets of orders. So a run
    takes all lines of the orders it touches, as they were and as they are now, and adds the difference
    of the two totals to the stored ones. Marts over the same lines may share one ``log`` of them.
    """

    def __init__(self, warehouse: Warehouse, products: DataFrame, log: LandingLog | None = None):
        self.products = products
        self.log = log or LandingLog(warehouse, "category_lines")
        self.state = VersionedState(warehouse, "incremental_category_mart")

    def current(self) -> DataFrame | None:
        totals = self.state.read(TOTALS)
        if totals is None:
            return None
        revenue = F.when(F.col("n_priced") > 0, F.col("revenue"))
        return totals.select("product_category", F.col("nb_orders").cast(LongType()).alias("nb_orders"), revenue.alias("total_revenue"))

    def run(self, landed_lines: DataFrame) -> None:
        """Take in the lines that landed since the last run."""
        done = self.state.mark()
        self.log.append_new(landed_lines)
        new = self.log.read(done)
        if new is None or self.log.version() == done:
            return
        new = retail.typed(new, "order_items")
        before = None if done is None else retail.typed(self.log.read(until=done), "order_items")
        after = new if before is None else before.unionByName(new)
        self._change(new, (before, self.products), (after, self.products))

    def refresh_products(self, products: DataFrame, changed: DataFrame) -> None:
        """Use new product rows; ``changed`` (id) lists the products whose rows differ."""
        lines = self.log.read()
        if lines is not None:
            lines = retail.typed(lines, "order_items")
            affected = lines.join(changed, lines["product_id"] == changed["id"], "left_semi")
            self._change(affected, (lines, self.products), (lines, products))
        self.products = products

    def _change(self, affected: DataFrame, before: tuple[DataFrame | None, DataFrame], after: tuple[DataFrame, DataFrame]) -> None:
        """Replace what the affected lines' orders added ``before`` by what they add ``after``: (lines, products) each."""
        if before[0] is None:
            totals = [category_totals(order_items_enriched(*after))]
        else:
            orders = affected.where("order_id is not null").select("order_id").distinct()
            # Lines without an order have no order to compare: all are taken, and equal ones cancel out. They are
            # totalled apart, as the others lie together by order already.
            def whole(lines: DataFrame, products: DataFrame) -> list[DataFrame]:
                taken = lines.join(orders, lines["order_id"] == orders["order_id"], "left_semi"), lines.where("order_id is null")
                return [category_totals(order_items_enriched(part, products)) for part in taken]

            totals = [self.state.read(TOTALS), *map(_negative, whole(*before)), *whole(*after)]
        self.state.commit({TOTALS: _added(totals)}, self.log.version())


def incremental_category_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored category mart up to date with the lines that have landed; the mart."""
    lines = read_source(spark, source_dir, LINES)
    products = retail.typed(drop_duplicate_rows(read_source(spark, source_dir, PRODUCTS)), "products")
    mart = IncrementalCategoryMart(_warehouse(spark, source_dir, "incremental_category_mart"), products)
    mart.run(lines)
    current = mart.current()
    if current is None:
        return spark.createDataFrame([], "product_category string, nb_orders bigint, total_revenue decimal(38,2)")
    return current
