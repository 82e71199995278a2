"""The data quality mart: run log, check results, entity metrics and table catalog."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.rows import create_literal_df
from martwright.runtime import ParallelTasks, attach_observation
from martwright.sources.store import Store

RUN_EVENTS = "mart/run_log"
INDICATORS = "mart/indicator_log"
ENTITY_METRICS = "mart/entity_metrics"
CATALOG = "mart/catalog"

MART_TABLES = {
    RUN_EVENTS: "The start and the end of every run.",
    INDICATORS: "Graded check results, by run.",
    ENTITY_METRICS: "Row counts and statistics of processed tables, by run.",
}

# Maps each store layer to its name in the catalog.
CATALOG_LAYERS = {"star": "DWH", "mart": "DQM", "products": "DataProduct"}

_TABLE_SCHEMAS = {
    RUN_EVENTS: {
        "run_id": "string",
        "process": "string",
        "loaded_at": "timestamp_ntz",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "outcome": "string",
        "comment": "string",
        "figures": "map<string,bigint>",
    },
    INDICATORS: {
        "run_id": "string",
        "loaded_at": "timestamp_ntz",
        "entity": "string",
        "check_name": "string",
        "column_name": "string",
        "total": "bigint",
        "violations": "bigint",
        "value": "double",
        "status": "string",
        "severity": "string",
        "samples": "array<string>",
    },
    ENTITY_METRICS: {
        "run_id": "string",
        "loaded_at": "timestamp_ntz",
        "entity": "string",
        "column_name": "string",
        "metric": "string",
        "value": "double",
    },
}

_unfinished_runs: ContextVar[ParallelTasks | None] = ContextVar(
    "unfinished_runs", default=None
)
_registration_lock = threading.Lock()


def now_literal() -> Column:
    """Return the current timestamp as a literal, so that task retries write the same value."""
    return F.lit(datetime.now(UTC).isoformat()).cast("timestamp")


def new_run_id(process: str) -> str:
    """Generate a unique run ID."""
    return f"{process}-{uuid.uuid4().hex}"


def derive_run_outcome(
    failure_count: Column, is_partial: Column, warning_count: Column
) -> Column:
    """Derive a run's outcome from its failure and warning counts and whether input was missing."""
    return (
        F.when(failure_count > 0, "FAILED")
        .when(is_partial, "PARTIAL")
        .when(warning_count > 0, "SUCCESS_WITH_WARNINGS")
        .otherwise("SUCCESS")
    )


def append_to_mart(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Append to one of the ``MART_TABLES`` and return the stored rows. Missing columns are null."""
    input_columns = set(rows.columns)
    conformed_df = rows.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _TABLE_SCHEMAS[table].items()
        )
    )
    return store.written(store.append(table, conformed_df))


def run_log(store: Store) -> DataFrame:
    """Aggregate events into one row per run. A run without an end event is ``IN_PROGRESS``."""
    events_by_run = store.read(RUN_EVENTS).groupBy("run_id", "process", "loaded_at")
    elapsed_micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return events_by_run.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.coalesce(F.max("outcome"), F.lit("IN_PROGRESS")).alias("outcome"),
        F.max("comment").alias("comment"),
        F.first("figures", ignorenulls=True).alias("figures"),
    ).withColumn("duration_s", elapsed_micros / 1e6)


class Run:
    """A single job run. Its records are written asynchronously while the job continues.

    A run that raises is ``FAILED``. Otherwise ``derive_run_outcome`` sets the outcome from the
    recorded checks, so a failed check fails the run even though its tables were written. The run's
    comment distinguishes the two cases.
    """

    def __init__(self, store: Store, process: str, tasks: ParallelTasks):
        self.id = new_run_id(process)
        self.process = process
        self.is_partial = False
        self._findings: list[dict[str, int]] = []
        self._store = store
        self._tasks = tasks

    def meanwhile(self, func: Callable[..., Any], *args: Any) -> Future:
        """Submit background work the job's result does not depend on, such as planning checks."""
        return self._tasks.submit(func, *args)

    def record(self, results_df: DataFrame) -> Future[DataFrame]:
        """Append check results to the indicator log. The future resolves to the stored rows."""

        def write() -> DataFrame:
            observed_df, observation = attach_observation(
                results_df.withColumn("run_id", F.lit(self.id)),
                warned=F.count_if(F.col("status") == "WARNING"),
                failed=F.count_if(~F.col("status").isin("PASS", "INFO", "WARNING")),
            )
            stored_df = append_to_mart(self._store, INDICATORS, observed_df)
            self._findings.append(observation.get)
            return stored_df

        return self._tasks.submit(write)

    def measure(self, metrics_df: DataFrame) -> Future[DataFrame]:
        """Append (entity, metric, value) rows to the entity metrics table."""
        run_metrics_df = metrics_df.withColumn("run_id", F.lit(self.id))
        return self._tasks.submit(
            append_to_mart, self._store, ENTITY_METRICS, run_metrics_df
        )

    def measure_columns(
        self, report_df: DataFrame, *metric_cols: str
    ) -> Future[DataFrame]:
        """Unpivot ``metric_cols`` and append them as entity metrics. Needs an ``entity`` column."""
        id_cols = [
            name for name in ("entity", "loaded_at") if name in report_df.columns
        ]
        value_cols = [F.col(name).cast("double").alias(name) for name in metric_cols]
        return self.measure(report_df.unpivot(id_cols, value_cols, "metric", "value"))

    def count_rows(
        self, rows: Mapping[str, int], metric: str = "rows"
    ) -> Future[DataFrame]:
        """Append the row count of each entity to the entity metrics table."""
        counts = (
            {"entity": name, "metric": metric, "value": n} for name, n in rows.items()
        )
        schema = "entity string, metric string, value double"
        return self.measure(create_literal_df(self._store.spark, counts, schema))

    def register(
        self, descriptions: Mapping[str, str], rows: Mapping[str, int] | None = None
    ) -> Future:
        """Upsert catalog entries for stored tables, taking their row counts from ``rows``."""
        entries_df = create_literal_df(
            self._store.spark,
            (
                {
                    "table_name": name.partition("/")[2],
                    "layer": CATALOG_LAYERS[name.partition("/")[0]],
                    "description": description,
                    "created_by": self.process,
                    "row_count": rows and rows[name],
                }
                for name, description in descriptions.items()
            ),
            "table_name string, layer string, description string, created_at timestamp, "
            "created_by string, row_count bigint",
        ).withColumn("created_at", now_literal())

        def write() -> None:
            with (
                _registration_lock
            ):  # Prevent lost updates when concurrent runs rewrite the catalog
                self._store.upsert(CATALOG, entries_df, ["table_name"])

        return self._tasks.submit(write)

    def verdict(self) -> dict[str, Column]:
        """Return the outcome and comment columns for a run that finished without raising."""
        failed, warned = (
            sum(counts[key] for counts in self._findings)
            for key in ("failed", "warned")
        )
        return {
            "outcome": derive_run_outcome(
                F.lit(failed), F.lit(self.is_partial), F.lit(warned)
            ),
            "comment": F.lit(
                f"Finished with failed checks: {failed}" if failed else None
            ),
        }

    def event(self, **columns: Column) -> DataFrame:
        """Build a single-row run log event with the given columns."""
        records = [{"run_id": self.id, "process": self.process}]
        event_df = create_literal_df(
            self._store.spark, records, "run_id string, process string"
        )
        return event_df.withColumns(columns)


@contextmanager
def _track_run(store: Store, process: str) -> Iterator[Run]:
    tasks = ParallelTasks(store.spark)
    run = Run(store, process, tasks)

    def log_end_event(**columns: Column) -> None:
        append_to_mart(store, RUN_EVENTS, run.event(ended_at=now_literal(), **columns))

    try:
        with tasks:
            tasks.submit(
                append_to_mart, store, RUN_EVENTS, run.event(started_at=now_literal())
            )
            yield run
    except Exception as error:
        log_end_event(
            outcome=F.lit("FAILED"), comment=F.lit(f"{type(error).__name__}: {error}")
        )
        raise
    log_end_event(**run.verdict())


@contextmanager
def logged_run(store: Store, process: str) -> Iterator[Run]:
    """Log a run's start and end events. The end event is written after all its pending writes.

    A run interrupted by anything other than an ordinary ``Exception`` stays ``IN_PROGRESS``.
    """
    with ExitStack() as stack:
        yield stack.enter_context(_track_run(store, process))
        if background_tasks := _unfinished_runs.get():
            background_tasks.submit(stack.pop_all().close)


@contextmanager
def overlapping_runs(store: Store) -> Iterator[None]:
    """Let each job in the block start while the previous one writes its checks and end event."""
    with ParallelTasks(store.spark) as background_tasks:
        token = _unfinished_runs.set(background_tasks)
        try:
            yield
        finally:
            _unfinished_runs.reset(token)
