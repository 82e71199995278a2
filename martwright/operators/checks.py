"""Data quality checks.

All checks share a result schema: ``entity``, ``check_name``, ``column_name``, the ``total``
evaluated, the number of ``violations``, a summary metric ``value``, ``status`` and ``severity``.

Row-level checks are declared as SQL conditions, so any number of them can share a single table
scan. Thresholds are compared using integer arithmetic and are exact at their boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import seconds_between
from martwright.functions.money import sum_or_zero
from martwright.functions.text import sql_text
from martwright.operators.integrity import ForeignKey
from martwright.operators.rows import create_literal_df, union_all

CHECK_KEY_COLUMNS = ("entity", "check_name", "column_name")

# Regular expressions by format name. Each must match the entire value.
FORMAT_PATTERNS = {
    "email": r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}",
    "phone": r"\+?[\d\s\-()]{10,}",
    "date_iso": r"\d{4}-\d{2}-\d{2}",
    "postal_code": r"[\p{L}\p{N}_\s\-]{3,10}",
    "customer_id": r"[A-Z]{3,5}",
    "currency_code": r"[A-Z]{3}",
}

VIOLATION_PCT = "if(total = 0, 0D, 100D * violations / total)"


def _is_missing_sql(column: str, blanks_count: bool = False) -> str:
    """Build a SQL predicate matching nulls of any type and, unless ``blanks_count``, blank text."""
    if blanks_count:
        return f"({column} IS NULL)"
    return f"({column} IS NULL OR typeof({column}) = 'string' AND trim(string({column})) = '')"


class Grade(NamedTuple):
    """The status and severity of a check result."""

    status: str
    severity: str

    @property
    def sql(self) -> str:
        """The grade as a SQL struct."""
        return f"struct('{self.status}' AS status, '{self.severity}' AS severity)"


PASS = Grade("PASS", "LOW")
INFO = Grade("INFO", "LOW")
WARNING = Grade("WARNING", "MEDIUM")
FAIL = Grade("FAIL", "HIGH")
CRITICAL_FAIL = Grade("FAIL", "CRITICAL")


def build_grading_sql(*branches: tuple[str, Grade], otherwise: Grade) -> str:
    """Build a SQL CASE expression that returns the grade of the first matching branch."""
    cases = " ".join(
        f"WHEN {condition} THEN {grade.sql}" for condition, grade in branches
    )
    return f"CASE {cases} ELSE {otherwise.sql} END"


def grade_on_any_violation(grade: Grade = FAIL) -> str:
    """Build grading SQL that returns ``grade`` if there are any violations."""
    return build_grading_sql(("violations = 0", PASS), otherwise=grade)


def grade_on_violation_rate(fail_pct: float, empty: Grade = PASS) -> str:
    """Build grading SQL that warns on violations below ``fail_pct`` percent and fails otherwise."""
    return build_grading_sql(
        ("total = 0", empty),
        ("violations = 0", PASS),
        (f"100 * violations < {fail_pct} * total", WARNING),
        otherwise=FAIL,
    )


def apply_grading(
    metrics_df: DataFrame, grading: str, value: str = "violations"
) -> DataFrame:
    """Add ``value``, ``status`` and ``severity`` columns to a DataFrame of check metrics."""
    return metrics_df.selectExpr(
        "*", f"double({value}) AS value", f"inline(array({grading}))"
    )


def with_check_key(
    df: DataFrame, entity: str, check_name: str, column: str | None = None
) -> DataFrame:
    """Prepend the ``CHECK_KEY_COLUMNS`` that identify the check."""
    key_values = zip((entity, check_name, column), CHECK_KEY_COLUMNS, strict=True)
    return df.selectExpr(
        *(f"{sql_text(value)} AS {name}" for value, name in key_values), "*"
    )


@dataclass(frozen=True)
class Check:
    """A row-level check.

    Each row matching ``applies`` adds ``cells`` to the total and ``broken``, a predicate or a
    count, to the violations; nulls are ignored. ``grading`` and ``value`` are SQL expressions over
    ``total`` and ``violations``.
    """

    name: str
    column: str | None
    broken: str
    grading: str = grade_on_any_violation()
    applies: str = "true"
    value: str = "violations"
    cells: str = "1"


def min_rows(minimum: int = 1, grade: Grade = FAIL) -> Check:
    """Check that the table has at least ``minimum`` rows."""
    grading = build_grading_sql((f"total >= {minimum}", PASS), otherwise=grade)
    return Check("min_rows", None, "false", grading, value="total")


def row_count(expected: int, grade: Grade = FAIL) -> Check:
    """Check that the table has exactly ``expected`` rows."""
    grading = build_grading_sql((f"total = {expected}", PASS), otherwise=grade)
    return Check("row_count", None, "false", grading, value="total")


def not_null(column: str, grade: Grade = FAIL) -> Check:
    """Check that the column contains no nulls."""
    return Check("not_null", column, f"{column} IS NULL", grade_on_any_violation(grade))


def null_rate(column: str, fail_pct: float = 15) -> Check:
    """Check the percentage of nulls in the column. Blank strings are not treated as null."""
    return Check(
        "null_rate",
        column,
        f"{column} IS NULL",
        grade_on_violation_rate(fail_pct),
        value=VIOLATION_PCT,
    )


def missing_rate(column: str, fail_pct: float = 10) -> Check:
    """Check the percentage of null, empty and blank values in the column."""
    grading = grade_on_violation_rate(fail_pct)
    return Check(
        f"missing_{column}",
        column,
        _is_missing_sql(column),
        grading,
        value=VIOLATION_PCT,
    )


class Bounds(NamedTuple):
    """Inclusive lower and upper bounds for a column; both are optional."""

    column: str
    low: float | None = None
    high: float | None = None

    @property
    def too_low(self) -> str:
        """SQL predicate matching values below the lower bound."""
        return "false" if self.low is None else f"{self.column} < {self.low}"

    @property
    def too_high(self) -> str:
        """SQL predicate matching values above the upper bound."""
        return "false" if self.high is None else f"{self.column} > {self.high}"


RANGE_GRADING = grade_on_any_violation(Grade("FAIL", "MEDIUM"))


def in_range(bounds: Bounds) -> Check:
    """Check that the column's values are within ``bounds``. Nulls pass."""
    violation_sql = f"{bounds.too_low} OR {bounds.too_high}"
    return Check(f"range_{bounds.column}", bounds.column, violation_sql, RANGE_GRADING)


def satisfies(name: str, condition: str) -> Check:
    """Check that a cross-field condition holds, skipping rows where it evaluates to null."""
    return Check(name, None, f"NOT ({condition})", applies=f"({condition}) IS NOT NULL")


def completeness(
    columns: Sequence[str],
    pass_pct: float = 95,
    warn_pct: float = 80,
    blanks_count: bool = False,
) -> Check:
    """Check the percentage of populated values in ``columns``. An empty table scores 0 and warns.

    Empty and blank strings are treated as missing unless ``blanks_count`` is set.
    """
    grading = build_grading_sql(
        ("total = 0", WARNING),
        (f"100 * (total - violations) >= {pass_pct} * total", PASS),
        (f"100 * (total - violations) >= {warn_pct} * total", WARNING),
        otherwise=FAIL,
    )
    return Check(
        "completeness",
        ",".join(columns),
        " + ".join(
            f"int({_is_missing_sql(column, blanks_count)})" for column in columns
        ),
        grading,
        value="if(total = 0, 0D, 100D * (total - violations) / total)",
        cells=str(len(columns)),
    )


def matches_format(
    column: str, format_name: str, fail_pct: float = 5, blanks_count: bool = False
) -> Check:
    """Check values against a ``FORMAT_PATTERNS`` entry, skipping blanks unless ``blanks_count``."""
    if format_name not in FORMAT_PATTERNS:
        return Check("format", column, "false", Grade("ERROR", "MEDIUM").sql)
    pattern = sql_text(rf"(?U)\A(?:{FORMAT_PATTERNS[format_name]})\z")
    grading = grade_on_violation_rate(fail_pct, empty=Grade("WARNING", "LOW"))
    filter_sql = f"NOT {_is_missing_sql(column, blanks_count)}"
    return Check("format", column, f"NOT {column} RLIKE {pattern}", grading, filter_sql)


def in_domain(
    column: str,
    allowed: Iterable[str],
    ignore_case: bool = False,
    also_allowed: str = "false",
    fail_pct: float = 5,
    empty_grade: Grade = PASS,
) -> Check:
    """Check that each non-null value is in ``allowed`` or its row satisfies ``also_allowed``."""
    case_template = "upper({})" if ignore_case else "{}"
    allowed_sql = ", ".join(case_template.format(sql_text(value)) for value in allowed)
    violation_sql = f"NOT (array_contains(array({allowed_sql}), {case_template.format(column)}) OR {also_allowed})"
    grading = grade_on_violation_rate(fail_pct, empty_grade)
    return Check("domain", column, violation_sql, grading, f"{column} IS NOT NULL")


def _check_option_sql(exprs: Sequence[str]) -> str:
    """Build a SQL CASE expression that evaluates ``exprs[_position]`` for each result row."""
    positions_by_expr: dict[str, list[str]] = {}
    for position, expr in enumerate(exprs):
        positions_by_expr.setdefault(expr, []).append(str(position))
    cases = (
        f"WHEN _position IN ({', '.join(positions)}) THEN {sql}"
        for sql, positions in positions_by_expr.items()
    )
    return f"CASE {' '.join(cases)} END"


def _results(
    metrics_df: DataFrame, entity_checks: Sequence[tuple[str, Check]]
) -> DataFrame:
    """Add check keys and grades to metrics whose ``_position`` indexes into ``entity_checks``."""
    checks = [check for _, check in entity_checks]
    key_values = zip(
        *((entity, check.name, check.column) for entity, check in entity_checks),
        strict=True,
    )
    key_exprs = [
        f"array({', '.join(map(sql_text, values))})[_position] AS {name}"
        for values, name in zip(key_values, CHECK_KEY_COLUMNS, strict=True)
    ]
    grading = _check_option_sql([check.grading for check in checks])
    value = _check_option_sql([check.value for check in checks])
    return apply_grading(metrics_df.selectExpr(*key_exprs, "*"), grading, value).drop(
        "_position"
    )


def run_suite(
    tables: Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[Check]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a suite in one scan per table, returning a row per check and optional ``by`` group."""
    entity_checks: list[tuple[str, Check]] = []
    metric_dfs = []
    for entity, checks in suite.items():
        metrics_sql = ", ".join(
            f"struct({position} AS _position, "
            f"sum(if({check.applies}, {check.cells}, 0)) AS total, "
            f"sum(if({check.applies}, bigint({check.broken}), 0)) AS violations)"
            for position, check in enumerate(checks, len(entity_checks))
        )
        entity_checks += [(entity, check) for check in checks]
        metric_dfs.append(
            tables[entity].groupBy(*by).agg(F.expr(f"array({metrics_sql}) AS _all"))
        )
    metrics_df = union_all(metric_dfs).selectExpr(*by, "inline(_all)")
    return _results(metrics_df.fillna(0, ["total", "violations"]), entity_checks)


def run_checks(
    df: DataFrame, entity: str, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run checks on a single table. See ``run_suite``."""
    return run_suite({entity: df}, {entity: checks}, by)


def _with_samples(
    results_df: DataFrame,
    counts_df: DataFrame,
    group_cols: Sequence[str],
    limit: int,
    by_frequency: bool,
) -> DataFrame:
    """Add ``samples``: the top ``limit`` non-null ``sample`` values per group in ``counts_df``.

    Spark applies the rank limit in each task before the shuffle, so no group is collected in full.
    """
    order = [
        F.col("sample").isNull(),
        *([F.desc("count")] if by_frequency else []),
        "sample",
    ]
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_df = counts_df.withColumn("_rank", rank).filter(F.col("_rank") <= limit)
    ranked = F.sort_array(F.collect_list(F.struct("_rank", "sample", "count")))
    samples_df = top_df.groupBy(*group_cols).agg(
        F.array_compact(ranked["sample"]).alias("samples")
    )
    return results_df.join(samples_df, list(group_cols), "left").withColumn(
        "samples", F.coalesce("samples", F.array())
    )


def run_sampled_suite(
    tables: Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[Check]],
    samples: int,
    by_frequency: bool,
) -> DataFrame:
    """Run checks on non-null values like ``run_suite``, adding up to ``samples`` violating values.

    Samples are the smallest values or, with ``by_frequency``, the most frequent ones, with ties
    broken by ascending value.
    """
    entity_checks = [
        (entity, check) for entity, checks in suite.items() for check in checks
    ]

    def evaluate_checks(entity: str) -> DataFrame:
        structs_sql = ", ".join(
            f"struct({position} AS _position, int({check.applies}) AS weight, "
            f"if(({check.applies}) AND ({check.broken}), string({check.column}), NULL) AS sample)"
            for position, (check_entity, check) in enumerate(entity_checks)
            if check_entity == entity
        )
        return tables[entity].selectExpr(f"inline(array({structs_sql}))")

    evaluated_df = union_all(map(evaluate_checks, suite))
    positions_df = evaluated_df.sparkSession.range(len(entity_checks), numPartitions=1)
    all_checks_df = positions_df.selectExpr("int(id) AS _position")
    counts_df = (
        union_all([evaluated_df, all_checks_df])
        .groupBy("_position", "sample")
        .agg(sum_or_zero("weight").alias("count"))
    )
    metrics_df = counts_df.groupBy("_position").agg(
        F.sum("count").alias("total"),
        F.expr("sum(if(sample IS NULL, 0, count))").alias("violations"),
    )
    return _results(
        _with_samples(metrics_df, counts_df, ["_position"], samples, by_frequency),
        entity_checks,
    )


def unique_keys(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
    samples: int = 0,
    fail_pct: float = 1,
    nulls_count: bool = False,
) -> DataFrame:
    """Count duplicate keys per table as ``repeated_keys``, and all their rows as violations.

    Rows with a null in any key column are skipped unless ``nulls_count`` is set. ``samples`` is the
    number of most frequent duplicate keys to report.
    """

    def count_keys(entity: str) -> DataFrame:
        key_cols = keys[entity]
        filter_sql = (
            "true"
            if nulls_count
            else " AND ".join(f"{col} IS NOT NULL" for col in key_cols)
        )
        key_sql = f"concat_ws(',', {', '.join(f'string({col})' for col in key_cols)})"
        counts_df = (
            tables[entity]
            .groupBy(*by, *key_cols)
            .agg(F.expr(f"count_if({filter_sql}) AS count"))
        )
        counts_df = counts_df.selectExpr(
            *by, "count", f"if(count > 1, {key_sql}, NULL) AS sample"
        )
        if not by:
            placeholder_df = create_literal_df(
                counts_df.sparkSession, [{"count": 0}], "count bigint"
            )
            counts_df = union_all([counts_df, placeholder_df])
        return with_check_key(counts_df, entity, "unique_key", ",".join(key_cols))

    counts_df = union_all(map(count_keys, keys))
    metrics_df = counts_df.groupBy(*CHECK_KEY_COLUMNS, *by).agg(
        F.expr("sum(count) AS total"),
        F.expr("count_if(count > 1) AS repeated_keys"),
        F.expr("sum(if(count > 1, count, 0)) AS violations"),
    )
    if samples:
        duplicates_df = counts_df.filter("count > 1")
        metrics_df = _with_samples(
            metrics_df, duplicates_df, ["entity", *by], samples, by_frequency=True
        )
    return apply_grading(metrics_df, grade_on_violation_rate(fail_pct))


def duplicate_rows(df: DataFrame, entity: str, fail_pct: float = 1) -> DataFrame:
    """Count exact duplicate rows after the first occurrence as violations. An empty table fails."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_rows"))
    total = sum_or_zero("_rows")
    metrics_df = counts_df.agg(
        total.alias("total"), (total - F.count("*")).alias("violations")
    )
    results_df = with_check_key(metrics_df, entity, "duplicate_rows")
    return apply_grading(
        results_df, grade_on_violation_rate(fail_pct, empty=FAIL), VIOLATION_PCT
    )


def referential(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Check referential integrity by counting orphaned child rows for each foreign key.

    Null keys are not violations. Child and parent values for all keys are unioned and grouped in
    one aggregation. This avoids a join, and hot keys are partially aggregated before the shuffle.
    """

    def select_keys(
        position: int, table: str, column: str, is_parent: bool
    ) -> DataFrame:
        is_integer = dict(tables[table].dtypes)[column] in ("int", "bigint")
        return tables[table].selectExpr(
            f"{position} AS _position",
            f"bigint({column if is_integer else 'NULL'}) AS number",
            f"string({'NULL' if is_integer else column}) AS text",
            f"{is_parent} AS is_parent",
        )

    key_dfs = []
    for position, fk in enumerate(foreign_keys):
        key_dfs.append(select_keys(position, fk.child, fk.column, is_parent=False))
        key_dfs.append(
            select_keys(position, fk.parent, fk.parent_column, is_parent=True)
        )
    # Add a null parent per foreign key so that nulls pass and empty tables still get a result row.
    null_parents = (
        {"_position": idx, "is_parent": True} for idx in range(len(foreign_keys))
    )
    spark = key_dfs[0].sparkSession
    key_dfs.append(
        create_literal_df(spark, null_parents, "_position int, is_parent boolean")
    )
    metrics_df = (
        union_all(key_dfs)
        .groupBy("_position", "number", "text")
        .agg(
            F.expr("count_if(NOT is_parent) AS children"),
            F.expr("max(is_parent) AS found"),
        )
        .groupBy("_position")
        .agg(
            F.expr("sum(children) AS total"),
            F.expr("sum(if(found, 0, children)) AS violations"),
        )
    )
    grading = grade_on_any_violation(CRITICAL_FAIL)
    entity_checks = [
        (fk.child, Check("referential", fk.column, "false", grading))
        for fk in foreign_keys
    ]
    return _results(metrics_df, entity_checks)


def check_bounds(
    df: DataFrame, entity: str, bounds: Sequence[Bounds], by: Sequence[str] = ()
) -> DataFrame:
    """Run range checks, reporting ``too_low`` and ``too_high`` violation counts separately."""
    counts_sql = ", ".join(
        f"struct('range_{limits.column}' AS check_name, '{limits.column}' AS column_name, "
        f"count(*) AS total, count_if({limits.too_low}) AS too_low, "
        f"count_if({limits.too_high}) AS too_high)"
        for limits in bounds
    )
    metrics_df = (
        df.groupBy(*by)
        .agg(F.expr(f"array({counts_sql})").alias("_counts"))
        .selectExpr(f"{sql_text(entity)} AS entity", *by, "inline(_counts)")
        .withColumn("violations", F.expr("too_low + too_high"))
    )
    return apply_grading(metrics_df, RANGE_GRADING)


def freshness(
    df: DataFrame,
    entity: str,
    columns: Sequence[str],
    as_of: Column,
    by: Sequence[str] = (),
    pass_hours: float = 24,
    warn_hours: float = 72,
) -> DataFrame:
    """Check each date column's freshness: ``value`` is the hours from ``newest`` to ``as_of``.

    ``as_of`` is a timestamp without time zone, either a literal or one of the ``by`` columns.
    """
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS total, max({name}) AS newest, "
        f"datediff(max({name}), min({name})) AS span_days)"
        for name in columns
    )
    metrics_df = (
        df.groupBy(*by)
        .agg(F.expr(f"array({stats_sql})").alias("_spans"))
        .selectExpr(
            f"{sql_text(entity)} AS entity",
            "'freshness' AS check_name",
            *by,
            "inline(_spans)",
        )
        .withColumn(
            "_age", seconds_between(F.col("newest").cast("timestamp_ntz"), as_of)
        )
    )
    grading = build_grading_sql(
        (f"_age <= {pass_hours} * 3600", PASS),
        (f"_age IS NULL OR _age <= {warn_hours} * 3600", WARNING),
        otherwise=FAIL,
    )
    return apply_grading(metrics_df, grading, "double(_age) / 3600").drop("_age")


def with_failure_count(
    results_df: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col`` with the number of non-passing results in each row's group.

    Collecting a group is safe: it has one row per check, regardless of the checked tables' size.
    """
    failure_count = F.count_if(F.col("status") != "PASS").cast("int").alias(output_col)
    grouped_df = results_df.groupBy(*by).agg(
        F.collect_list(F.struct("*")).alias("_results"), failure_count
    )
    return grouped_df.select(F.inline("_results"), output_col)
