"""The gated run: ingest, blocking staging gate, mart build, advisory tests.

Spark actions happen only at step boundaries: the raw writes, the gate
verdict (one small aggregate), the version writes and commit of the build,
the test verdict and the history append. Everything else stays lazy.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.clean import drop_duplicate_rows, normalize_columns, stringify_columns
from gatehouse.operators.quality import (
    FAIL,
    Rule,
    explained_suite,
    has_failure,
    load_rules,
    run_tests,
)
from gatehouse.plans import retail
from gatehouse.sources.files import RULES, read_source
from gatehouse.sources.warehouse import MARTS, RAW, Warehouse

log = logging.getLogger(__name__)

OK, FAILED, SKIP = "OK", "FAILED", "SKIP"
STEPS = ((1, "ingestion"), (2, "quality_gate"), (3, "build"), (4, "tests"))
RUN_STEP = (5, "run")
#: Tables of one build, which are committed and published together.
BUILT = [retail.INT_ORDERS, retail.INT_ITEMS, retail.MART_ORDERS, retail.MART_CATEGORIES]
HISTORY = "runs"
QUALITY = "quality"

T = TypeVar("T")
R = TypeVar("R")


def concurrently(fn: Callable[[T], R], items: list[T]) -> list[R]:
    """Apply ``fn`` to every item in its own thread; results in item order.

    Each call submits its own Spark jobs; the first failure is raised after
    all calls have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [pool.submit(fn, item) for item in items]
        wait(futures)
        return [f.result() for f in futures]


class PipelineFailed(RuntimeError):
    """A blocking step failed; the run stopped there."""


def retry(fn: Callable[[], T], attempts: int = 2, delay_seconds: float = 10.0) -> T:
    """Call ``fn``, retrying after a failure until ``attempts`` calls were made."""
    for attempt in range(1, attempts + 1):
        try:
            return fn()
        except Exception:
            if attempt == attempts:
                raise
            log.warning("attempt %d failed; retrying in %.0fs", attempt, delay_seconds, exc_info=True)
            time.sleep(delay_seconds)
    raise AssertionError("unreachable")


class Pipeline:
    """One retail pipeline: sources in ``source_dir``, stored tables under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str,
        rules: list[Rule] | None = None,
        retry_delay_seconds: float = 10.0,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse = Warehouse(spark, root)
        self._rules = rules
        self.retry_delay_seconds = retry_delay_seconds

    # -- rules ----------------------------------------------------------------
    @property
    def rules(self) -> list[Rule]:
        if self._rules is None:
            self._rules = load_rules(read_source(self.spark, self.source_dir, RULES))
        return self._rules

    def suite(self, name: str) -> list[Rule]:
        return [r for r in self.rules if r.suite == name]

    # -- step 1: ingestion ------------------------------------------------------
    def load_source(self, raw_table: str) -> tuple[int, int]:
        """Load one source into its raw table: (rows read, rows written)."""
        with self.warehouse.loading(RAW, [raw_table]):
            return self._replace_raw(raw_table)

    def _replace_raw(self, raw_table: str) -> tuple[int, int]:
        self.warehouse.ensure_namespace(RAW)
        source = normalize_columns(read_source(self.spark, self.source_dir, retail.RAW_SOURCES[raw_table]))
        read = Observation(f"read_{raw_table}_{uuid.uuid4().hex[:8]}")
        counted = source.observe(read, F.count(F.lit(1)).alias("rows"))
        written = self.warehouse.replace(RAW, raw_table, stringify_columns(drop_duplicate_rows(counted)))
        return int(read.get["rows"]), written

    def _ingest_one(self, raw_table: str) -> tuple[str, int, int]:
        rows_read, _ = self._replace_raw(raw_table)
        loaded = self.warehouse.read(RAW, raw_table)
        rows_loaded = loaded.count()
        sample = load_validation(loaded, loaded.columns[0], total=rows_loaded).collect()
        log.info("loaded %s: %d rows, sample %s", raw_table, rows_loaded, sample)
        return raw_table, rows_read, rows_loaded

    def ingest(self) -> DataFrame:
        """Replace the four raw tables; one row per table with rows read and loaded.

        The four loads are independent Spark jobs submitted together, so the
        scheduler interleaves their stages instead of running them one by one.
        They count as loaded once all four are complete.
        """
        with self.warehouse.loading(RAW, list(retail.RAW_SOURCES)):
            rows = concurrently(self._ingest_one, list(retail.RAW_SOURCES))
        self.register_staging_views()
        return self.spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_loaded bigint")

    def raw_ready(self) -> bool:
        return set(retail.RAW_SOURCES) <= self.warehouse.loaded(RAW)

    # -- staging views ------------------------------------------------------------
    def register_staging_views(self) -> None:
        """Point each staging view at its raw table; drop the view of a table that isn't loaded."""
        loaded = self.warehouse.loaded(RAW)
        for view, raw_table in retail.STAGING_VIEWS.items():
            if raw_table in loaded:
                self.warehouse.register_view(view, self.warehouse.path(RAW, raw_table))
            else:
                self.warehouse.drop_view(view)

    def staging_tables(self) -> dict[str, DataFrame | None]:
        """The staging views by name; None for a table that isn't loaded."""
        loaded = self.warehouse.loaded(RAW)
        return {
            view: self.spark.table(self.warehouse.view_name(view)) if raw_table in loaded else None
            for view, raw_table in retail.STAGING_VIEWS.items()
        }

    # -- step 2: gate ---------------------------------------------------------------
    def gate(self, tables: dict[str, DataFrame | None] | None = None) -> DataFrame:
        """Run the staging suite, store its results, and return them.

        A failed allowed-values check shows its first bad values.
        """
        if tables is None:
            self.register_staging_views()
            tables = self.staging_tables()
        rules = self.suite("staging")
        self.warehouse.replace(QUALITY, "staging_results", explained_suite(self.spark, tables, rules))
        return self.warehouse.read(QUALITY, "staging_results").orderBy("table_name", "check_no")

    # -- step 3: build ----------------------------------------------------------------
    def typed_inputs(self) -> retail.Inputs:
        def load(raw_table: str) -> DataFrame:
            return retail.typed(self.warehouse.read(RAW, raw_table), raw_table)

        return retail.Inputs(load("customers"), load("products"), load("orders"), load("order_items"))

    def build(self, inputs: retail.Inputs | None = None) -> DataFrame:
        """Store the enriched tables and both marts as one new version, then switch to it.

        The enriched tables are written first and the marts are computed from
        what was written, so the line join runs once. Nothing is visible
        until the commit; a failure leaves the previous version in place.
        The inputs are the raw tables unless others are given.
        """
        w = self.warehouse
        version = w.new_version()
        orders_e, items_e = retail.enriched(inputs or self.typed_inputs())
        concurrently(
            lambda item: w.write_version(MARTS, version, item[0], item[1]),
            [(retail.INT_ORDERS, orders_e), (retail.INT_ITEMS, items_e)],
        )
        stored_orders = self.spark.read.parquet(w.version_path(MARTS, version, retail.INT_ORDERS))
        stored_items = self.spark.read.parquet(w.version_path(MARTS, version, retail.INT_ITEMS))
        order_mart, category_mart = retail.marts(stored_orders, stored_items)
        concurrently(
            lambda item: w.write_version(MARTS, version, item[0], item[1]),
            [(retail.MART_ORDERS, order_mart), (retail.MART_CATEGORIES, category_mart)],
        )
        w.commit(MARTS, version, BUILT)
        self.publish()
        counts = [(n, self.spark.read.parquet(w.version_path(MARTS, version, n)).count()) for n in BUILT]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

    def publish(self) -> None:
        """Let the built tables' names show the newest build, also one that stopped right after its commit."""
        self.warehouse.publish(MARTS, BUILT)

    def read_mart(self, name: str) -> DataFrame:
        return self.warehouse.read_current(MARTS, name)

    def read_marts(self) -> tuple[DataFrame, DataFrame]:
        """The order mart and the category mart, both of the same build."""
        marts = self.warehouse.read_together(MARTS, [retail.MART_ORDERS, retail.MART_CATEGORIES])
        return marts[retail.MART_ORDERS], marts[retail.MART_CATEGORIES]

    # -- step 4: tests ------------------------------------------------------------------
    def test(self) -> DataFrame:
        """Run the advisory column tests on the stored marts."""
        names = [retail.MART_ORDERS, retail.MART_CATEGORIES]
        built = self.warehouse.has_current(MARTS, retail.MART_ORDERS)
        tables = dict(zip(names, self.read_marts() if built else (None, None)))
        return run_tests(self.spark, tables, self.suite("mart_tests"))

    # -- the run --------------------------------------------------------------------------
    def run(self, skip_ingest: bool = False, raise_on_failure: bool = False) -> DataFrame:
        """Run the steps in order and append their statuses to the run history.

        A FAILED ingestion, gate or build ends the run; failed tests do not.
        """
        self.publish()
        run_id = uuid.uuid4().hex
        run_ts = datetime.now().replace(microsecond=0)
        statuses: list[tuple[int, str, str]] = []

        def record(step_no: int, step: str, status: str) -> None:
            statuses.append((step_no, step, status))

        stopped = False
        if skip_ingest:
            record(1, "ingestion", SKIP)
        else:
            try:
                self.ingest()
                record(1, "ingestion", OK)
            except Exception:
                log.exception("ingestion failed")
                record(1, "ingestion", FAILED)
                stopped = True
        if not stopped:
            try:
                results = retry(self.gate, delay_seconds=self.retry_delay_seconds)
                gate_ok = not has_failure(results)
            except Exception:
                log.exception("quality gate failed")
                gate_ok = False
            record(2, "quality_gate", OK if gate_ok else FAILED)
            stopped = not gate_ok
        if not stopped:
            try:
                retry(self.build, delay_seconds=self.retry_delay_seconds)
                record(3, "build", OK)
            except Exception:
                log.exception("build failed")
                record(3, "build", FAILED)
                stopped = True
        if not stopped:
            try:
                tests = self.test()
                tests_ok = not bool(tests.agg(F.count_if(F.col("outcome") == FAIL)).first()[0])
            except Exception:
                log.exception("tests failed")
                tests_ok = False
            record(4, "tests", OK if tests_ok else FAILED)
        overall = OK if all(s in (OK, SKIP) for _, _, s in statuses) else FAILED
        record(*RUN_STEP, overall)
        self.append_history(run_id, run_ts, statuses)
        steps = self.spark.createDataFrame(statuses, "step_no int, step string, status string")
        if raise_on_failure and stopped:
            raise PipelineFailed(f"run {run_id} stopped: {statuses}")
        return steps

    def append_history(self, run_id: str, run_ts: datetime, statuses: list[tuple[int, str, str]]) -> None:
        seq = time.time_ns()
        rows = [(run_id, run_ts, seq, n, step, status) for n, step, status in statuses]
        df = self.spark.createDataFrame(
            rows, "run_id string, run_ts timestamp, seq long, step_no int, step string, status string"
        )
        self.warehouse.append(HISTORY, "history", df.coalesce(1))

    def history(self) -> DataFrame | None:
        if not self.warehouse.exists(HISTORY, "history"):
            return None
        return self.warehouse.read(HISTORY, "history")


def latest_run_status(history: DataFrame) -> DataFrame:
    """Step statuses of the most recent run: latest run time, ties to the later append."""
    latest = history.select("run_id", "run_ts", "seq").distinct().orderBy(F.desc("run_ts"), F.desc("seq")).limit(1)
    return (
        history.join(latest.select("run_id"), "run_id")
        .select("step_no", "step", "status", "run_ts")
        .orderBy("step_no")
    )


def load_validation(raw: DataFrame, order_column: str | None = None, k: int = 5, total: int | None = None) -> DataFrame:
    """The first ``k`` rows of a loaded table, with the table's row count on each.

    Rows are ordered by ``order_column`` read as a number (nulls last), then by
    ``loaded_at`` when present, then by the other columns (nulls last). The
    sample is a distributed top-k.
    """
    order_column = order_column or raw.columns[0]
    order = [F.col(order_column).try_cast("decimal(38,0)").asc_nulls_last()]
    if "loaded_at" in raw.columns and order_column != "loaded_at":
        order.append(F.col("loaded_at").asc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in raw.columns if c not in (order_column, "loaded_at")]
    order.append(F.col(order_column).asc_nulls_last())
    sample = raw.orderBy(*order).limit(k)
    # The row count is one number: Parquet answers it from file footers.
    if total is None:
        total = raw.count()
    return sample.withColumn("row_count", F.lit(total).cast("bigint")).orderBy(*order)
