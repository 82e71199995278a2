"""Load delivered files into typed staging tables, quarantining invalid files and records."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import sum_or_zero
from martwright.functions.text import sql_text
from martwright.mart import Run, logged_run
from martwright.operators import checks
from martwright.operators.checks import Check
from martwright.operators.rows import create_literal_df, union_all
from martwright.plans.quality import rules
from martwright.runtime import run_in_parallel, attach_observation
from martwright.sources import csv_files, csv_folder
from martwright.sources.schemas import (
    DELTA_BATCH_ENTITIES,
    FIRST_BATCH_ENTITIES,
    Entity,
)
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

_COUNT_COLUMNS = ("refused_files", "records", "loaded", "rejected", "copies")


def receive_files(
    store: Store, files: DataFrame, entities: Collection[Entity], batch_name: str
) -> tuple[DataFrame, DataFrame]:
    """Parse all files in one pass, partition by entity, and return the readable and refused files.

    ``files`` has either a ``content`` column or, if it comes from ``list_landing_files``, a
    ``path`` column. Both results include each file's encoding and its raw and normalized header.
    """
    is_refused = F.col("refusal").isNotNull()
    if "content" in files.columns:
        parsed_files = csv_files.parse_file_headers(files, entities).withColumns(
            {
                "records": F.when(~is_refused, F.col("records")),
                "content": F.when(is_refused, F.col("content")),
            }
        )
    else:
        parsed_files = csv_folder.parse_listed_file_headers(files, entities)
    columns = [name for name in parsed_files.columns if name != "declared"]
    landing_target = (
        f"landing/{batch_name}_files",
        [name for name in columns if name != "content"],
    )
    quarantine_target = (
        f"quarantine/{batch_name}_files",
        [name for name in columns if name != "records"],
    )
    entity_names_sql = ", ".join(sql_text(entity.name) for entity in entities)
    partition_expr = f"array_position(array({entity_names_sql}), entity)"
    return tuple(
        map(
            store.written,
            store.split(
                parsed_files,
                is_refused,
                landing_target,
                quarantine_target,
                partition_expr,
            ),
        )
    )


def load_entity(store: Store, batch_name: str, entity: Entity) -> dict:
    """Overwrite an entity's staging and quarantine tables from received files, and return counts.

    Records are parsed and cast only once; key deduplication reads the stored result.
    """
    partition_filter = create_literal_df(
        store.spark, [{"entity": entity.name}], "entity string"
    )
    entity_files = store.read(f"landing/{batch_name}_files", near=partition_filter)
    read_records = (
        csv_files.file_records
        if "records" in entity_files.columns
        else csv_folder.listed_records
    )
    typed_df = csv_files.cast_and_validate_records(
        read_records(entity_files), entity
    ).drop("entity", "invalid_values")
    is_rejected = F.col("reason").isNotNull()
    pruned_df = typed_df.withColumn("record", F.when(is_rejected, F.col("record")))
    observed_df, observation = attach_observation(pruned_df, records=F.count("*"))
    deduplicated_df = csv_files.deduplicate_and_reject_conflicts(observed_df, entity)
    loaded, rejected = store.split(
        deduplicated_df.withColumn("fields", F.when(is_rejected, F.col("fields"))),
        is_rejected,
        (f"staging/{entity.name}", entity.columns),
        (f"quarantine/{entity.name}_records", csv_files.REJECT_COLUMNS),
    )
    entity_metadata = {"entity": entity.name, "file_name": entity.file_name}
    return {
        **entity_metadata,
        **observation.get,
        "loaded": loaded.rows,
        "rejected": rejected.rows,
    }


def _validate_staged_tables(
    run: Run,
    staged: Tables,
    loaded: Mapping[str, int],
    suite: Mapping[str, list[Check]],
) -> None:
    """Run the suite and key uniqueness checks, and verify row counts against the loaded counts."""
    min_rows_checks = [] if any(loaded.values()) else [checks.min_rows()]
    checks_by_table = {
        name: [checks.row_count(n), *min_rows_checks, *suite[name]]
        for name, n in loaded.items()
    }
    run.record(checks.run_suite(staged, checks_by_table))
    business_keys = {
        name: key for name, key in rules.BUSINESS_KEYS.items() if name in loaded
    }
    run.record(checks.unique_keys(staged, business_keys))


def _stage_entities(
    store: Store,
    files: DataFrame,
    batch_name: str,
    entities: Mapping[str, Entity],
    suite: Mapping[str, list[Check]],
) -> DataFrame:
    """Load and validate the entities in one run, and report their file and record counts."""
    with logged_run(store, f"stage_{batch_name}") as run:
        readable_files, refused_files = receive_files(
            store, files, entities.values(), batch_name
        )
        load_stats = run_in_parallel(
            store.spark, entities, lambda n: load_entity(store, batch_name, entities[n])
        )
        loaded = {name: stats["loaded"] for name, stats in load_stats.items()}
        run.is_partial = not all(loaded.values())
        run.meanwhile(
            _validate_staged_tables, run, store.layer("staging"), loaded, suite
        )

        file_counts = (
            union_all([readable_files, refused_files])
            .groupBy("entity")
            .agg(
                F.count("*").alias("files"),
                F.count_if(F.col("encoding") != "UTF-8").alias("latin1_files"),
                F.count("refusal").alias("refused_files"),
            )
        )
        schema = "entity string, file_name string, records bigint, loaded bigint, rejected bigint"
        report = (
            create_literal_df(store.spark, load_stats.values(), schema)
            .join(file_counts, "entity", "left")
            .fillna(0)
            .withColumn("copies", F.expr("records - loaded - rejected"))
        )
        run.measure_columns(report, "files", "latin1_files", *_COUNT_COLUMNS)
    return report


def load_first_batch(store: Store, files: DataFrame) -> DataFrame:
    """Overwrite the twelve staging tables from ``files``, validate them, and report on each."""
    report = _stage_entities(
        store, files, "first_batch", FIRST_BATCH_ENTITIES, rules.FIRST_BATCH_SUITE
    )
    status = (
        F.when(F.expr("files > 0 AND loaded = 0"), "FAIL")
        .when(F.expr("files = 0 OR refused_files > 0 OR rejected > 0"), "WARNING")
        .otherwise("PASS")
    )
    return report.select(
        "file_name", "files", "latin1_files", *_COUNT_COLUMNS, status.alias("status")
    )


def load_delta_batch(store: Store, files: DataFrame) -> DataFrame:
    """Overwrite the three delta staging tables from ``files``, and grade them by completeness."""
    report = _stage_entities(
        store, files, "delta", DELTA_BATCH_ENTITIES, rules.DELTA_SUITE
    )
    suite = {name: rules.COMPLETENESS_RULES[name] for name in DELTA_BATCH_ENTITIES}
    return report.join(
        checks.run_suite(store.layer("staging"), suite), "entity"
    ).select(
        "file_name",
        "files",
        *_COUNT_COLUMNS,
        F.col("value").alias("completeness"),
        "status",
    )


def compute_control_totals(staged: DataFrame, entity: Entity) -> DataFrame:
    """Compute each column's ``null_count`` and exact ``control_total`` for source reconciliation.

    Strings are summed as their length in code points, dates as days since 1970, booleans as 0 or 1.
    """
    sql_templates = {
        **dict.fromkeys(("string", "binary"), "length({})"),
        **dict.fromkeys(("date", "timestamp_ntz"), "unix_date(date({}))"),
    }

    def aggregate_column(name: str, data_type: str) -> Column:
        value_sql = sql_templates.get(data_type, "{}").format(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            sum_or_zero(F.expr(value_sql).try_cast("decimal(38,4)")).alias(
                "control_total"
            ),
        )

    totals_df = staged.agg(
        F.array(
            *(aggregate_column(*column) for column in entity.columns.items())
        ).alias("all")
    )
    return totals_df.select(F.lit(entity.file_name).alias("file_name"), F.inline("all"))


def load_folder(store: Store, path: str, entities: Mapping[str, Entity]) -> DataFrame:
    """Stage the entities' CSV files under ``path``, and report their counts and control totals."""
    suite = {**rules.FIRST_BATCH_SUITE, **rules.DELTA_SUITE}
    report = _stage_entities(
        store,
        csv_folder.list_landing_files(store.spark, path),
        "folder",
        entities,
        suite,
    )
    staged = store.layer("staging")
    totals = union_all(
        compute_control_totals(staged[name], entity)
        for name, entity in entities.items()
    )
    columns = (
        "file_name",
        "column_name",
        *_COUNT_COLUMNS[1:],
        "null_count",
        "control_total",
    )
    return totals.join(report, "file_name").select(*columns)


def stage_first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the first batch and count files and loaded, rejected and duplicate records by name."""
    files = read_source_tables(spark, data_dir)["landing_files"]
    return load_first_batch(Store.fresh(spark, "stage-first-batch"), files)


def stage_delta_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delta batch and report file and record counts and completeness by file name."""
    files = read_source_tables(spark, data_dir)["landing_files"]
    return load_delta_batch(Store.fresh(spark, "stage-delta-batch"), files)
