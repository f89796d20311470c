"""Declarative data-quality checks and column tests, evaluated as fused aggregates.

A suite is an ordered list of :class:`Rule` objects per table. The schema
check is decided from ``df.columns`` without reading data, which also tells
which later checks are skipped (after a schema failure) or fail outright
(their column is absent). Every remaining check of a table is one aggregate
expression, and all of them run in a single pass over the table:

* without a duplicate check, one global aggregate (no shuffle);
* with one, a group-by on that column whose partial aggregates also carry
  the row count, null counts, invalid counts and minimums, which a second,
  tiny aggregate folds together. Partial aggregation before the shuffle
  keeps a hot value down to one row per task.

The per-check values come back as rows through ``inline`` and are assessed by
Column expressions, so a suite result is an ordinary DataFrame. Only the
rules themselves (a bounded configuration table) are read on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from gatehouse.functions.columns import as_text, finite_number
from gatehouse.functions.ordering import small_ranked

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

CHECK_KINDS = (
    "schema",
    "row_count",
    "row_count_between",
    "missing_count",
    "duplicate_count",
    "invalid_count",
    "min",
)
TEST_KINDS = ("not_null", "unique", "accepted_values")
COMPARISONS = ("=", "!=", "<", "<=", ">", ">=")
_COLUMN_KINDS = ("missing_count", "duplicate_count", "invalid_count", "min") + TEST_KINDS

RESULT_SCHEMA = (
    "suite string, table_name string, check_no int, kind string, column_name string, "
    "name string, value double, outcome string, skipped boolean, detail string"
)
RESULT_COLUMNS = [
    "suite", "table_name", "check_no", "kind", "column_name", "name",
    "value", "outcome", "skipped", "detail",
]
TEST_RESULT_SCHEMA = (
    "suite string, table_name string, check_no int, kind string, column_name string, "
    "failures bigint, outcome string"
)
TEST_RESULT_COLUMNS = ["suite", "table_name", "check_no", "kind", "column_name", "failures", "outcome"]


class RuleError(ValueError):
    """A rule that cannot be evaluated as written."""


@dataclass(frozen=True)
class Rule:
    """One declared check or column test.

    A duplicate check of column combinations names them in ``columns``.
    """

    suite: str
    table_name: str
    check_no: int
    kind: str
    name: str
    column_name: str | None = None
    required_columns: tuple[str, ...] = ()
    op: str | None = None
    threshold: float | None = None
    lo: int | None = None
    hi: int | None = None
    fail_below: float | None = None
    warn_below: float | None = None
    allowed_values: tuple[str, ...] = field(default_factory=tuple)
    blocking: bool = False
    columns: tuple[str, ...] = ()
    rule_id: int | None = None
    strict: bool = field(default=True, compare=False)

    def problems(self) -> list[str]:
        """What keeps the rule from being evaluated as written."""
        found = []
        if self.kind not in CHECK_KINDS + TEST_KINDS:
            found.append(f"unknown kind {self.kind!r}")
        if self.op is not None and self.op not in COMPARISONS:
            found.append(f"comparison must be one of {COMPARISONS}, got {self.op!r}")
        if self.kind in _COLUMN_KINDS and not self.key_columns:
            found.append(f"{self.kind} needs a column")
        if self.kind == "schema" and not self.required_columns:
            found.append("schema check needs required columns")
        if self.kind in ("invalid_count", "accepted_values") and not self.allowed_values:
            found.append(f"{self.kind} needs a non-empty allowed list")
        return found

    def __post_init__(self) -> None:
        problems = self.problems()
        if self.strict and problems:
            raise RuleError(f"{self.name}: {'; '.join(problems)}")

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The columns a check reads: several for a combination, else its one column."""
        return self.columns or ((self.column_name,) if self.column_name else ())

    @property
    def unusable(self) -> str | None:
        """Why the rule cannot run at all (bad kind or comparison), else None.

        A missing column runs as a check on an absent column, and a missing
        allowed list as an empty one, so every non-null value is outside it.
        """
        if self.kind not in CHECK_KINDS + TEST_KINDS:
            return f"unknown kind {self.kind!r}"
        if self.op is not None and self.op not in COMPARISONS:
            return f"unknown comparison {self.op!r}"
        return None

    @property
    def comparison(self) -> tuple[str, float]:
        """The check's comparison: row counts default to '> 0', other counts to '= 0'."""
        default = ">" if self.kind == "row_count" else "="
        return (self.op or default, 0.0 if self.threshold is None else float(self.threshold))


def _opt(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    return value


def rules_from_rows(rows: Iterable) -> list[Rule]:
    """Rules from rows shaped like the rule table (``Row`` objects or dicts).

    A damaged row does not stop a suite: it becomes a rule whose result
    fails (see :attr:`Rule.unusable`) while the other rules still run.
    """
    rules = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        rules.append(
            Rule(
                suite=d["suite"],
                table_name=d["table_name"],
                check_no=int(d["check_no"]),
                kind=d["kind"],
                name=d["name"],
                column_name=_opt(d.get("column_name")),
                required_columns=tuple(d.get("required_columns") or ()),
                op=_opt(d.get("op")),
                threshold=_opt(d.get("threshold")),
                lo=_opt(d.get("lo")),
                hi=_opt(d.get("hi")),
                fail_below=_opt(d.get("fail_below")),
                warn_below=_opt(d.get("warn_below")),
                allowed_values=tuple(d.get("allowed_values") or ()),
                blocking=bool(d.get("blocking") or False),
                rule_id=_opt(d.get("rule_id")),
                strict=False,
            )
        )
    return rules


def load_rules(rule_table: DataFrame, suite: str | None = None) -> list[Rule]:
    """Read the rules of one suite (or all) from a rule table, in check order."""
    df = rule_table
    if suite is not None:
        df = df.filter(F.col("suite") == suite)
    rows = df.orderBy("suite", "table_name", "check_no").collect()
    return rules_from_rows(rows)


# -- judging ------------------------------------------------------------------

def compare(value: Column, op: str, n: float) -> Column:
    lit = F.lit(float(n))
    return {
        "=": value == lit,
        "!=": value != lit,
        "<": value < lit,
        "<=": value <= lit,
        ">": value > lit,
        ">=": value >= lit,
    }[op]


def outcome_of(rule: Rule, value: Column) -> Column:
    """PASS, WARN or FAIL for a computed value of ``rule``."""
    if rule.kind == "min":
        out = F.when(value.isNull(), F.lit(WARN))
        if rule.fail_below is not None:
            out = out.when(value < F.lit(float(rule.fail_below)), F.lit(FAIL))
        if rule.warn_below is not None:
            out = out.when(value < F.lit(float(rule.warn_below)), F.lit(WARN))
        return out.otherwise(F.lit(PASS))
    if rule.kind == "row_count_between":
        ok = F.lit(True)
        if rule.lo is not None:
            ok = ok & (value >= F.lit(float(rule.lo)))
        if rule.hi is not None:
            ok = ok & (value <= F.lit(float(rule.hi)))
        return F.when(value.isNotNull() & ok, F.lit(PASS)).otherwise(F.lit(FAIL))
    op, n = rule.comparison
    return F.when(value.isNotNull() & compare(value, op, n), F.lit(PASS)).otherwise(F.lit(FAIL))


def _invalid(col: Column, allowed: Sequence[str]) -> Column:
    return col.isNotNull() & ~as_text(col).isin(list(allowed))


# -- evaluation ---------------------------------------------------------------

@dataclass
class _Plan:
    static: list[tuple] = field(default_factory=list)
    fused: list[Rule] = field(default_factory=list)
    extra_duplicates: list[Rule] = field(default_factory=list)
    group_columns: tuple[str, ...] = ()


def _column_label(rule: Rule) -> str | None:
    return ", ".join(rule.key_columns) or None


def _static_row(rule: Rule, value, outcome: str, skipped: bool, detail: str | None) -> tuple:
    return (
        rule.suite, rule.table_name, rule.check_no, rule.kind, _column_label(rule),
        rule.name, None if value is None else float(value), outcome, skipped, detail,
    )


def _plan_table(df: DataFrame | None, rules: Sequence[Rule]) -> _Plan:
    plan = _Plan()
    columns = list(df.columns) if df is not None else []
    schema_failed = False
    for rule in sorted(rules, key=lambda r: r.check_no):
        if rule.unusable is not None:
            plan.static.append(_static_row(rule, None, FAIL, False, f"malformed rule: {rule.unusable}"))
            continue
        if rule.kind == "schema":
            missing = [c for c in rule.required_columns if c not in columns]
            if missing:
                plan.static.append(_static_row(rule, len(missing), FAIL, False, "missing: " + ", ".join(missing)))
                schema_failed = True
            else:
                plan.static.append(_static_row(rule, 0, PASS, False, None))
            continue
        if schema_failed:
            plan.static.append(_static_row(rule, None, WARN, True, "skipped: schema check failed"))
            continue
        if df is None:
            plan.static.append(_static_row(rule, None, FAIL, False, f"table not found: {rule.table_name}"))
            continue
        absent = [c for c in rule.key_columns if c not in columns]
        if rule.kind in _COLUMN_KINDS and (absent or not rule.key_columns):
            plan.static.append(_static_row(rule, None, FAIL, False, f"column not found: {', '.join(absent) or None}"))
            continue
        if rule.kind == "duplicate_count":
            if not plan.group_columns:
                plan.group_columns = rule.key_columns
            elif rule.key_columns != plan.group_columns:
                plan.extra_duplicates.append(rule)
                continue
        plan.fused.append(rule)
    return plan


def _partial_and_final(df: DataFrame, rule: Rule, idx: int, grouped: bool) -> tuple[Column | None, Column]:
    """Partial aggregate (per group) and the final expression over partials."""
    name = f"_p{idx}"
    c = F.col(f"`{rule.column_name}`") if rule.column_name else None
    if rule.kind in ("row_count", "row_count_between"):
        partial, final = F.count(F.lit(1)), F.coalesce(F.sum(F.col(name)), F.lit(0))
    elif rule.kind == "missing_count":
        partial, final = F.count_if(c.isNull()), F.coalesce(F.sum(F.col(name)), F.lit(0))
    elif rule.kind == "invalid_count":
        partial, final = F.count_if(_invalid(c, rule.allowed_values)), F.coalesce(F.sum(F.col(name)), F.lit(0))
    elif rule.kind == "min":
        partial = F.min(finite_number(c, df.schema[rule.column_name].dataType))
        final = F.min(F.col(name))
    elif rule.kind == "duplicate_count":
        partial, final = F.count(F.lit(1)), F.count_if(F.col(name) > 1)
    else:
        raise RuleError(f"{rule.name}: {rule.kind} is not a suite check")
    if not grouped:
        return None, partial
    return partial.alias(name), final


def _check_row(rule: Rule, value: Column) -> Column:
    v = value.cast(DoubleType())
    return F.struct(
        F.lit(rule.suite).alias("suite"),
        F.lit(rule.table_name).alias("table_name"),
        F.lit(rule.check_no).alias("check_no"),
        F.lit(rule.kind).alias("kind"),
        F.lit(_column_label(rule)).cast(StringType()).alias("column_name"),
        F.lit(rule.name).alias("name"),
        v.alias("value"),
        outcome_of(rule, v).alias("outcome"),
        F.lit(False).alias("skipped"),
        F.lit(None).cast(StringType()).alias("detail"),
    )


def _fused_results(df: DataFrame, plan: _Plan) -> DataFrame | None:
    if not plan.fused:
        return None
    grouped = bool(plan.group_columns)
    finals = []
    if grouped:
        partials = []
        for i, rule in enumerate(plan.fused):
            partial, final = _partial_and_final(df, rule, i, True)
            partials.append(partial)
            finals.append(final)
        stage = df.groupBy(*[F.col(f"`{c}`") for c in plan.group_columns]).agg(*partials)
    else:
        stage = df
        for i, rule in enumerate(plan.fused):
            finals.append(_partial_and_final(df, rule, i, False)[1])
    values = stage.agg(*[f.alias(f"_v{i}") for i, f in enumerate(finals)])
    rows = [_check_row(rule, F.col(f"_v{i}")) for i, rule in enumerate(plan.fused)]
    return values.select(F.inline(F.array(*rows)))


def _duplicate_result(df: DataFrame, rule: Rule) -> DataFrame:
    counts = df.groupBy(*[F.col(f"`{c}`") for c in rule.key_columns]).agg(F.count(F.lit(1)).alias("_n"))
    value = counts.agg(F.count_if(F.col("_n") > 1).alias("_v"))
    return value.select(F.inline(F.array(_check_row(rule, F.col("_v")))))


def run_suite(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    rules: Sequence[Rule],
) -> DataFrame:
    """Evaluate suite checks over named tables; one result row per rule.

    A table absent from ``tables`` (or mapped to None) lacks every column.
    Rows come in the order of ``rules``.
    """
    order = {(r.table_name, r.check_no): i for i, r in enumerate(rules)}
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind in TEST_KINDS:
            raise RuleError(f"{r.name}: {r.kind} is a column test, not a suite check")
        by_table.setdefault(r.table_name, []).append(r)
    parts: list[DataFrame] = []
    static: list[tuple] = []
    for table_name, table_rules in by_table.items():
        df = tables.get(table_name)
        plan = _plan_table(df, table_rules)
        static.extend(plan.static)
        fused = _fused_results(df, plan) if df is not None else None
        if fused is not None:
            parts.append(fused)
        for rule in plan.extra_duplicates:
            parts.append(_duplicate_result(df, rule))
    result = spark.createDataFrame(static, RESULT_SCHEMA)
    if not rules:
        return result
    for p in parts:
        result = result.unionByName(p)
    position = F.create_map(
        *[x for (t, n), i in order.items() for x in (F.lit(f"{t}\u0000{n}"), F.lit(i))]
    )
    key = F.concat(F.col("table_name"), F.lit("\u0000"), F.col("check_no").cast(StringType()))
    return result.withColumn("_order", position[key]).orderBy("_order").drop("_order")


def bad_values(tables: Mapping[str, DataFrame | None], rules: Sequence[Rule], k: int = 5) -> DataFrame | None:
    """The first ``k`` distinct bad values of each allowed-values check, in ascending binary order.

    One row per check that has any: table_name, check_no, bad_values. None without such a check.
    """
    parts = []
    for rule in rules:
        df = tables.get(rule.table_name)
        if rule.kind != "invalid_count" or df is None or rule.column_name not in df.columns:
            continue
        c = F.col(f"`{rule.column_name}`")
        first = df.where(_invalid(c, rule.allowed_values)).select(as_text(c).alias("value")).distinct().orderBy("value").limit(k)
        parts.append(
            first.groupBy(F.lit(rule.table_name).alias("table_name"), F.lit(rule.check_no).alias("check_no"))
            .agg(F.sort_array(F.collect_list("value")).alias("bad_values"))
        )
    return reduce(DataFrame.unionByName, parts) if parts else None


def explained(results: DataFrame, tables: Mapping[str, DataFrame | None], rules: Sequence[Rule]) -> DataFrame:
    """Suite results with the first bad values in ``detail`` of each failed allowed-values check.

    Evaluates the suite: its results, one row per rule, decide which checks need a look at the data.
    """
    rows = results.collect()
    failed = {(r["table_name"], r["check_no"]) for r in rows if r["outcome"] == FAIL and r["value"] is not None}
    found = bad_values(tables, [r for r in rules if (r.table_name, r.check_no) in failed])
    samples = {} if found is None else {(r["table_name"], r["check_no"]): r["bad_values"] for r in found.collect()}
    return _with_samples(results.sparkSession, rows, samples)


def _with_samples(spark: SparkSession, rows: Sequence, samples: Mapping[tuple[str, int], Sequence[str]]) -> DataFrame:
    """Result rows with the bad values of (table, check number) in their ``detail``."""
    text = {check: "bad values: " + ", ".join(map(repr, values)) for check, values in samples.items()}
    full = [(*r[:-1], text.get((r["table_name"], r["check_no"]), r["detail"])) for r in rows]
    return spark.createDataFrame(full, RESULT_SCHEMA)


def explained_suite(spark: SparkSession, tables: Mapping[str, DataFrame | None], rules: Sequence[Rule]) -> DataFrame:
    """``run_suite`` with the bad values behind each failed allowed-values check."""
    return explained(run_suite(spark, tables, rules), tables, rules)


def has_failure(results: DataFrame) -> bool:
    """True if any result is FAIL (one small aggregate)."""
    return bool(results.agg(F.count_if(F.col("outcome") == FAIL)).first()[0])


def suite_summary(results: DataFrame) -> DataFrame:
    """PASS, FAIL and WARN totals per suite and over all ('all'), with verdicts.

    Skipped checks count as WARN and also in ``n_skipped``. Only FAIL fails.
    """
    totals = results.rollup("suite").agg(
        F.count_if(F.col("outcome") == PASS).cast(LongType()).alias("n_pass"),
        F.count_if(F.col("outcome") == FAIL).cast(LongType()).alias("n_fail"),
        F.count_if(F.col("outcome") == WARN).cast(LongType()).alias("n_warn"),
        F.count_if(F.col("skipped")).cast(LongType()).alias("n_skipped"),
        F.grouping("suite").alias("_total"),
    )
    return totals.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("suite")).alias("suite"),
        "n_pass",
        "n_fail",
        "n_warn",
        "n_skipped",
        F.when(F.col("n_fail") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("verdict"),
    ).orderBy(F.col("suite") == "all", "suite")


# -- column tests ---------------------------------------------------------------

def run_tests(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    rules: Sequence[Rule],
) -> DataFrame:
    """Evaluate column tests; one row per rule with its failure count.

    not_null counts null rows; unique counts non-null values in two or more
    rows; accepted_values counts distinct non-null values outside the list.
    A test passes at zero failures. A missing column fails with null failures.
    """
    order = {(r.table_name, r.check_no): i for i, r in enumerate(rules)}
    parts: list[DataFrame] = []
    static: list[tuple] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind in CHECK_KINDS:
            raise RuleError(f"{r.name}: {r.kind} is a suite check, not a column test")
        by_table.setdefault(r.table_name, []).append(r)

    def row(rule: Rule, failures: Column) -> Column:
        f = failures.cast(LongType())
        return F.struct(
            F.lit(rule.suite).alias("suite"),
            F.lit(rule.table_name).alias("table_name"),
            F.lit(rule.check_no).alias("check_no"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.column_name).cast(StringType()).alias("column_name"),
            f.alias("failures"),
            F.when(f == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("outcome"),
        )

    for table_name, table_rules in by_table.items():
        df = tables.get(table_name)
        columns = list(df.columns) if df is not None else []
        global_rules: list[Rule] = []
        for rule in table_rules:
            if rule.unusable is not None or rule.column_name not in columns:
                static.append((rule.suite, rule.table_name, rule.check_no, rule.kind, rule.column_name, None, FAIL))
            elif rule.kind == "unique":
                c = F.col(f"`{rule.column_name}`")
                counts = df.filter(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                value = counts.agg(F.count_if(F.col("_n") > 1).alias("_v"))
                parts.append(value.select(F.inline(F.array(row(rule, F.col("_v"))))))
            else:
                global_rules.append(rule)
        nulls = [r for r in global_rules if r.kind == "not_null"]
        if nulls:
            values = df.agg(*[F.count_if(F.col(f"`{r.column_name}`").isNull()).alias(f"_v{i}") for i, r in enumerate(nulls)])
            parts.append(values.select(F.inline(F.array(*[row(r, F.col(f"_v{i}")) for i, r in enumerate(nulls)]))))
        accepted = [r for r in global_rules if r.kind == "accepted_values"]
        if accepted:
            # Only bad values leave their row, as (rule, value) pairs; good rows add nothing to the shuffle.
            found = F.array(*[
                F.when(_invalid(c, r.allowed_values), F.struct(F.lit(i).alias("_rule"), as_text(c).alias("_value")))
                for i, r in enumerate(accepted) for c in [F.col(f"`{r.column_name}`")]
            ])
            pairs = df.select(F.inline(F.array_compact(found))).distinct()
            values = pairs.agg(*[F.count_if(F.col("_rule") == i).alias(f"_v{i}") for i in range(len(accepted))])
            parts.append(values.select(F.inline(F.array(*[row(r, F.col(f"_v{i}")) for i, r in enumerate(accepted)]))))
    result = spark.createDataFrame(static, TEST_RESULT_SCHEMA)
    if not rules:
        return result
    for p in parts:
        result = result.unionByName(p)
    position = F.create_map(
        *[x for (t, n), i in order.items() for x in (F.lit(f"{t}\u0000{n}"), F.lit(i))]
    )
    key = F.concat(F.col("table_name"), F.lit("\u0000"), F.col("check_no").cast(StringType()))
    return result.withColumn("_order", position[key]).orderBy("_order").drop("_order")


# -- single checks and failure listings --------------------------------------------

def check_schema(df: DataFrame | None, required: Sequence[str]) -> tuple[list[str], float, str]:
    """Missing required names (case-sensitive, in list order), their number, and the outcome."""
    columns = list(df.columns) if df is not None else []
    missing = [c for c in required if c not in columns]
    return missing, float(len(missing)), FAIL if missing else PASS


def single_check(spark: SparkSession, df: DataFrame | None, rule: Rule) -> DataFrame:
    """One check on one table: a single row of (value, outcome)."""
    return run_suite(spark, {rule.table_name: df}, [rule]).select("value", "outcome")


def test_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value found in two or more rows, with its number of rows."""
    c = F.col(f"`{column}`")
    return (
        df.filter(c.isNotNull())
        .groupBy(c)
        .agg(F.count(F.lit(1)).cast(LongType()).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def test_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is null, with all its columns."""
    return df.filter(F.col(f"`{column}`").isNull())


def test_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Each distinct non-null value outside ``accepted`` (compared as text), with its rows."""
    if not accepted:
        raise RuleError("accepted values must not be empty")
    c = F.col(f"`{column}`")
    return (
        df.filter(_invalid(c, accepted))
        .groupBy(as_text(c).alias("value"))
        .agg(F.count(F.lit(1)).cast(LongType()).alias("n_records"))
    )


def invalid_value_sample(df: DataFrame, column: str, allowed: Sequence[str], k: int = 5) -> DataFrame:
    """Up to ``k`` distinct invalid values in ascending binary order, numbered 1..k.

    Distinct values are found with a partial aggregate and the first ``k``
    with a distributed top-k, so no task holds more than its share.
    """
    if not allowed:
        raise RuleError("allowed values must not be empty")
    c = F.col(f"`{column}`")
    values = df.filter(_invalid(c, allowed)).select(as_text(c).alias("value")).distinct()
    first = values.orderBy("value").limit(k)
    return small_ranked(first, [F.col("value").asc()])


def streaming_suite(df: DataFrame, rules: Sequence[Rule]):
    """Split a table's suite into a running aggregate and an assessor for its values.

    Returns ``(values, assess)``: ``values`` is one global aggregate over
    ``df`` (a stream, kept by Spark's state store), and ``assess(batch)``
    turns a batch holding that one row into result rows. Duplicate checks
    need a state per key; :func:`streaming_findings` keeps it and
    :func:`with_findings` adds their results.
    """
    table_names = {r.table_name for r in rules}
    if len(table_names) != 1:
        raise RuleError("a streaming suite covers exactly one table")
    plan = _plan_table(df, rules)
    fused = [r for r in plan.fused if r.kind != "duplicate_count"]
    finals = [_partial_and_final(df, rule, i, False)[1].alias(f"_v{i}") for i, rule in enumerate(fused)]
    spark = df.sparkSession
    # Without a value to compute, the count still makes the stream run.
    values = df.agg(*(finals or [F.count(F.lit(1)).alias("_rows")]))

    def assess(batch: DataFrame | None) -> DataFrame:
        result = spark.createDataFrame(plan.static, RESULT_SCHEMA)
        if batch is not None and fused:
            rows = [_check_row(rule, F.col(f"_v{i}")) for i, rule in enumerate(fused)]
            result = result.unionByName(batch.select(F.inline(F.array(*rows))))
        return result.orderBy("check_no")

    return values, assess


def _keyed_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The duplicate and allowed-values checks that can run on ``df``."""
    plan = _plan_table(df, rules)
    return [r for r in [*plan.fused, *plan.extra_duplicates] if r.kind in ("duplicate_count", "invalid_count")]


def streaming_findings(df: DataFrame, rules: Sequence[Rule]) -> DataFrame | None:
    """The key values that a stream's duplicate and allowed-values checks object to, as they turn up.

    Columns: check_no, and key, the values of the check's columns as text. A
    duplicate check objects to a key once two different rows have it; a row
    sent again counts once. So the state holds the least and the greatest row
    of a key instead of all its rows, and a hot key is reduced in each task
    before the shuffle. Write it in update mode: a batch then gives only keys
    that it touched. None if no such check can run.
    """
    watched = _keyed_rules(df, rules)
    if not watched:
        return None
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    entries = []
    for rule in watched:
        columns = [F.col(f"`{c}`") for c in rule.key_columns]
        repeats = rule.kind == "duplicate_count"
        entry = F.struct(
            F.lit(rule.check_no).alias("check_no"),
            F.array(*[as_text(c) for c in columns]).alias("key"),
            F.when(F.lit(repeats), whole).alias("row"),
        )
        entries.append(entry if repeats else F.when(_invalid(columns[0], rule.allowed_values), entry))
    seen = df.select(F.inline(F.array_compact(F.array(*entries))))
    extremes = seen.groupBy("check_no", "key").agg(F.min("row").alias("least"), F.max("row").alias("greatest"))
    return extremes.where(F.col("least").isNull() | (F.col("least") != F.col("greatest"))).select("check_no", "key")


def with_findings(results: DataFrame, stream: DataFrame, rules: Sequence[Rule], found: DataFrame | None, k: int = 5) -> DataFrame:
    """Add duplicate checks, and the first ``k`` bad values of allowed-values checks, to a stream's results.

    ``found`` holds the distinct rows that :func:`streaming_findings` gave so far.
    """
    spark = results.sparkSession
    watched = _keyed_rules(stream, rules)
    counts = {} if found is None else {r["check_no"]: r["count"] for r in found.groupBy("check_no").count().collect()}
    repeats = [_check_row(r, F.lit(counts.get(r.check_no, 0))) for r in watched if r.kind == "duplicate_count"]
    if repeats:
        results = results.unionByName(spark.range(1).select(F.inline(F.array(*repeats))))
    rows = results.orderBy("check_no").collect()
    failed = {r["check_no"] for r in rows if r["outcome"] == FAIL}
    samples = {}
    for rule in watched:
        if rule.kind == "invalid_count" and rule.check_no in failed and rule.check_no in counts:
            first = found.where(F.col("check_no") == rule.check_no).select(F.col("key")[0].alias("value")).orderBy("value").limit(k)
            samples[rule.table_name, rule.check_no] = [r["value"] for r in first.collect()]
    return _with_samples(spark, rows, samples)
