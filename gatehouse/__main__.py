"""Command line: run the gated pipeline over a folder of source tables.

    python -m gatehouse SOURCE_DIR WAREHOUSE_DIR [--skip-ingest]

Prints the step statuses and exits with 1 when the run failed.
"""

from __future__ import annotations

import argparse
import sys

from gatehouse.plans.pipeline import FAILED, Pipeline
from gatehouse.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gatehouse", description="Run the gated retail pipeline.")
    parser.add_argument("source_dir", help="folder with shop_customers, shop_products, order_headers, order_lines, check_rules")
    parser.add_argument("warehouse_dir", help="folder for raw tables, marts, results and run history")
    parser.add_argument("--skip-ingest", action="store_true", help="reuse the raw tables of the last ingestion")
    args = parser.parse_args(argv)
    spark = get_session()
    steps = Pipeline(spark, args.source_dir, args.warehouse_dir).run(skip_ingest=args.skip_ingest).collect()
    for row in steps:
        print(f"{row['step_no']} {row['step']:<13} {row['status']}")
    return 1 if steps[-1]["status"] == FAILED else 0


if __name__ == "__main__":
    sys.exit(main())
