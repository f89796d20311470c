"""Operational drills run against a live pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatehouse.operators.quality import explained_suite
from gatehouse.plans.pipeline import QUALITY, Pipeline
from gatehouse.sources.warehouse import RAW

# The customer column renames the drill applies.
DRIFT_RENAMES = {"customer_id": "id", "country": "region", "signup_date": "created_at", "segment": "tier"}


def schema_drift_drill(p: Pipeline, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename the customer columns, run the staging gate on the drift, restore.

    The original customer columns are copied aside first; stg_customers is
    re-pointed at the renamed projection; the gate's results are stored
    before the view is restored, then the copy is dropped. Returns the
    stored gate results for the drifted input.
    """
    renames = renames or DRIFT_RENAMES
    if not p.raw_ready():
        p.ingest()
    w = p.warehouse
    original = w.read(RAW, "customers")
    w.replace("backup", "customers_before_drift", original)
    projection = ", ".join(
        f"`{c}` AS `{renames.get(c, c)}`" for c in original.columns
    )
    try:
        w.register_sql_view("stg_customers", f"SELECT {projection} FROM parquet.`{w.path(RAW, 'customers')}`")
        tables = p.staging_tables()
        results = explained_suite(p.spark, tables, p.suite("staging"))
        w.replace(QUALITY, "drift_results", results)
    finally:
        p.register_staging_views()
        w.drop("backup", "customers_before_drift")
    return w.read(QUALITY, "drift_results").orderBy("table_name", "check_no")
