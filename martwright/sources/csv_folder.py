"""Read CSV files of any size from a landing folder, splitting each file across tasks.

Spark's CSV reader applies one encoding and one column order to all its input files. An initial
line-by-line scan therefore detects each file's encoding and header, and matching files are then
read together. The CSV reader cannot split a file with quoted line breaks, so such files are read
as text lines and assembled into records by ``csv_lines``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.rows import (
    with_pushdown_barrier,
    create_literal_df,
    union_all,
)
from martwright.sources import csv_files, csv_lines
from martwright.sources.files import FileSystemClient
from martwright.sources.schemas import Entity

# A header with quoted line breaks must span fewer than this many lines.
HEADER_LINES = 1000

_RECORD_SCHEMA = (
    "entity string, file_id bigint, record_no int, record string, fields array<string>"
)
_QUOTED_FIELD_PATTERN = r'(?<![^,])(?:"[^"]*")++(?![^,])'


def list_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """List files recursively in the ``landing_files`` format, with ``path`` instead of ``content``.

    The sender is the name of the file's parent folder. A rewritten file counts as a new file.
    """
    file_rows = (
        {
            **file._asdict(),
            "sender": file.path.split("/")[-2],
            "file_name": file.path.split("/")[-1],
            "received_at": f"{datetime.fromtimestamp(file.modified_ms / 1000, UTC):%FT%T.%f}",
        }
        for file in FileSystemClient(spark, path).walk()
    )
    schema = "sender string, file_name string, received_at timestamp_ntz"
    files = create_literal_df(
        spark, file_rows, f"{schema}, path string, uri string, size bigint"
    )
    return files.select(F.xxhash64("path", "received_at", "size").alias("file_id"), "*")


def parse_listed_file_headers(
    files: DataFrame, entities: Iterable[Entity]
) -> DataFrame:
    """Apply ``csv_files.parse_file_headers`` to listed files.

    The result has a ``reading`` column with each file's read mode instead of ``records``.
    """
    entities, spark = list(entities), files.sparkSession
    files = files.filter(
        F.col("file_name").isin([entity.file_name for entity in entities])
    )
    paths = [
        path for (path,) in files.select("path").collect()
    ]  # Collects only the file listing
    lines = _read_lines(spark, paths)

    line = F.regexp_replace("value", r"\r\z", "")
    needs_custom_parser = F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "").contains(
        '"'
    ) | line.contains("\r")
    needs_custom_parser |= line.rlike(
        r"\A[\x00-\x20]+\z"
    )  # Spark's CSV reader would skip this line
    file_stats = lines.groupBy("uri").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("is_utf8"),
        F.bool_and(~needs_custom_parser).alias("in_lines"),
    )

    first_block = lines.filter("block = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )
    line_number = F.row_number().over(Window.partitionBy("uri").orderBy("place"))
    first_lines = first_block.filter(~F.col("value").isin("", "\r")).withColumn(
        "number", line_number
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("number", "value")))["value"]
    head = (
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
        .cast("binary")
        .alias("head")
    )
    file_heads = (
        first_lines.filter(F.col("number") <= HEADER_LINES).groupBy("uri").agg(head)
    )

    profiled_files = files.join(file_stats, "uri", "left").join(
        file_heads, "uri", "left"
    )
    with_content = profiled_files.withColumn("content", F.coalesce("head", F.lit(b"")))
    parsed_files = csv_files.parse_file_headers(
        with_content, entities, F.coalesce("is_utf8", F.lit(True))
    )
    read_mode = F.when(F.col("in_lines"), "by_line").otherwise("by_record")
    temp_columns = ("head", "content", "records", *file_stats.columns[1:])
    return parsed_files.withColumn("reading", read_mode).drop(*temp_columns)


def listed_records(opened: DataFrame) -> DataFrame:
    """Read listed files into one row per record, like ``csv_files.file_records``.

    The raw ``record`` text is kept only for malformed records, whose ``fields`` is null.
    """
    spark = opened.sparkSession
    accepted_files = opened.filter("refusal IS NULL")
    by_format = accepted_files.groupBy(
        "encoding", "reading", "positions", F.size("names").alias("width")
    )
    groups = by_format.agg(
        F.collect_list("path").alias("paths")
    ).collect()  # File listing only
    if not groups:
        return create_literal_df(spark, [], _RECORD_SCHEMA)
    record_dfs = []
    if single_line_dfs := [
        _read_file_group(spark, group) for group in groups if group.reading == "by_line"
    ]:
        file_lookup = accepted_files.select("uri", "entity", "file_id")
        record_dfs.append(union_all(single_line_dfs).join(file_lookup, "uri", "left"))
    if paths := [
        path for group in groups if group.reading != "by_line" for path in group.paths
    ]:
        record_dfs.append(_read_multiline_records(accepted_files, paths))
    columns = ("entity", "file_id", "int(NULL) AS record_no", "record", "fields")
    return union_all(record_dfs).selectExpr(*columns)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line's undecoded ``value``, with its file's ``uri`` and its ``block`` offset."""
    lines = spark.read.schema("value string").text(
        [*map(_escape_glob, paths)], lineSep="\n"
    )
    if not paths:
        lines = lines.withColumn(
            "_metadata", F.expr("struct('' file_path, 0L file_block_start)")
        )
    return lines.selectExpr(
        "_metadata.file_path AS uri", "_metadata.file_block_start AS block", "value"
    )


def _read_multiline_records(accepted_files: DataFrame, paths: list[str]) -> DataFrame:
    encodings = F.broadcast(
        accepted_files.select("uri", "file_id", "encoding")
    )  # One row per file
    lines = _read_lines(accepted_files.sparkSession, paths).join(
        encodings, "uri", "left"
    )
    latin1_text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    text = F.when(F.col("encoding") == "UTF-8", F.col("value")).otherwise(latin1_text)
    records = csv_lines.assemble_records(
        lines.select("file_id", "block", text.alias("value"))
    )
    headers = accepted_files.select(
        "file_id", "entity", "positions", F.size("names").alias("width")
    )
    parsed_df = csv_files.add_parsed_fields(
        records.join(F.broadcast(headers), "file_id", "left")
    )
    return parsed_df.withColumn(
        "record", F.when(F.col("fields").isNull(), F.col("record"))
    )


def _read_file_group(spark: SparkSession, group: Row) -> DataFrame:
    field_names = [f"field{index}" for index in range(group.width)]
    options = {
        "header": True,
        "encoding": "UTF-8" if group.encoding == "UTF-8" else "ISO-8859-1",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "columnNameOfCorruptRecord": "record",
    }
    schema = ", ".join(f"{name} string" for name in [*field_names, "record"])
    df = spark.read.options(**options).csv([*map(_escape_glob, group.paths)], schema)
    df = df.select(F.col("_metadata.file_path").alias("uri"), "*")
    df = df.select("uri", "record", F.array(*field_names).alias("as_written"))
    fields = csv_files.align_fields_to_schema(
        F.col("as_written"), F.lit(group.positions)
    )
    return with_pushdown_barrier(
        df, fields=F.when(F.col("record").isNull(), fields)
    ).drop("as_written")
