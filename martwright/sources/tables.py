"""Readers for the source directory, which has one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.schemas import SOURCE_SCHEMAS

Tables = Mapping[str, DataFrame]

# Lookup tables stored in ``code_lists``, mapped to the select expressions for their columns.
_LOOKUP_TABLE_COLUMNS = {
    "category": ("id AS category_id", "name AS category_name", "detail AS description"),
    "shipper": ("id AS shipper_id", "name AS company_name", "detail AS phone"),
    "sales_region": ("id AS region_id", "name AS region_description"),
    "territory": (
        "name AS territory_id",
        "detail AS territory_description",
        "parent_id AS region_id",
        "id AS serial",
    ),
    "country_region": ("id AS position", "name", "detail AS region"),
}


class MissingTable(KeyError):
    """Raised when a requested table does not exist."""


class LazyTables(dict):
    """Mapping of table names to DataFrames, each loaded on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        super().__init__()
        self._open_table = load_table

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._open_table(name))


def read_source_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the tables in a source directory using their declared schemas.

    The five lookup tables and the employee-territory pairs are exposed as separate tables.
    """

    def load_table(name: str) -> DataFrame:
        if name in _LOOKUP_TABLE_COLUMNS:
            lookup_df = tables["code_lists"].filter(F.col("list_name") == name)
            return lookup_df.selectExpr(*_LOOKUP_TABLE_COLUMNS[name])
        if name == "employee_territories":
            territory = F.explode("territory_ids").alias("territory_id")
            return tables["employees"].select("employee_id", territory).dropna()
        try:
            return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
                f"{data_dir}/{name}.parquet"
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingTable(f"{data_dir}/{name}.parquet") from error
            raise

    tables = LazyTables(load_table)
    return tables


def read_source_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a source table's Parquet files as a streaming DataFrame."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Use a glob pattern: a plain path must be a directory, but a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
