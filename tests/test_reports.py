"""Report jobs against their reference SQL, and reports built on stored marts against the jobs they sum up."""

from __future__ import annotations

import pytest

from gatehouse.operators import diagnostics, quality
from gatehouse.plans import jobs
from gatehouse.plans import report_sql as sql


def test_duplicate_combinations_with_nulls(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, 2), (None, None), (2, 2), (2, 2), (2, 2)], "a int, b int")
    rule = quality.Rule("s", "t", 1, "duplicate_count", "pairs", columns=("a", "b"))
    assert quality.single_check(spark, rows, rule).collect() == [(2.0, "FAIL")]
    assert quality.single_check(spark, rows.limit(0), rule).collect() == [(0.0, "PASS")]


def test_rows_are_set_aside_with_every_rule_they_break(spark):
    rows = spark.createDataFrame([(1, "x", 5), (1, "y", 5), (None, "x", 5), (2, None, -1), (3, "x", None)], "id int, kind string, n int")
    rules = [
        quality.Rule("s", "t", 1, "duplicate_count", "one id", "id"),
        quality.Rule("s", "t", 2, "missing_count", "id given", "id"),
        quality.Rule("s", "t", 3, "invalid_count", "known kind", "kind", allowed_values=("x",)),
        quality.Rule("s", "t", 4, "min", "n from 0", "n", fail_below=0.0, warn_below=9.0),
    ]
    marked = {tuple(r[:3]): r["reasons"] for r in diagnostics.mark_all_breaks(rows, rules).collect()}
    assert marked == {
        (1, "x", 5): ["one id"], (1, "y", 5): ["one id", "known kind"], (None, "x", 5): ["id given"],
        (2, None, -1): ["n from 0"], (3, "x", None): [],
    }
