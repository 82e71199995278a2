"""Parse CSV files stored in a binary table column into typed rows.

Spark's CSV reader cannot read from a table column, so parsing uses string functions instead:
``parse_file_headers`` returns one row per file, ``file_records`` returns one row per record,
``cast_and_validate_records`` adds typed values and reject reasons, and
``deduplicate_and_reject_conflicts`` handles duplicate keys. Only the last step shuffles. Files in
a folder, which may be of any size, are parsed into records by ``csv_folder``.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import recode, to_snake_case
from martwright.operators.rows import with_pushdown_barrier, union_all
from martwright.runtime import materialize
from martwright.sources.schemas import HEADER_OVERRIDES, Entity

# Field values treated as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "None",
)

# Possessive quantifiers avoid regex stack overflows on long fields. A quote opens quoted text only
# at the start of a field; anywhere else, or if it is never closed, it is a literal character.
_QUOTED_PATTERN = r'(?:"[^"]*")++'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*"
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_SIMPLE_RECORD_PATTERN = r'\A(?:(?:"[^",]*+"|[^",]*+)(?:,|\z))*+\z'

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?)?"
_VALUE_PATTERNS = {
    "bigint": r"-?\d+",
    "int": r"-?\d+",
    "double": r"-?0*\d{1,308}(\.\d+)?",
    "boolean": "[01]",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN,
}


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a fast path when no field needs quoting."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_PATTERN}\z")
        return F.when(is_quoted, unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    simple_fields = F.split(F.replace(record, F.lit('"')), ",")
    needs_quotes = record.contains('"') & ~record.rlike(_SIMPLE_RECORD_PATTERN)
    return F.when(needs_quotes, F.transform(raw_fields, unquote)).otherwise(
        simple_fields
    )


def canonical_record(record: Column) -> Column:
    """Normalise a record to minimal quoting, so records with equal fields have identical text."""

    def quote(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",]'), quoted).otherwise(field)

    normalised = F.array_join(F.transform(split_fields(record), quote), ",")
    return F.when(record.contains('"'), normalised).otherwise(record)


def decode_files(files: DataFrame, is_utf8: Column | bool = True) -> DataFrame:
    """Add each file's ``encoding``, its ``header`` fields and the text of its ``records``.

    If ``content`` is only a prefix of the file, ``is_utf8`` says whether the rest is valid UTF-8.
    """
    utf8_text = F.col("content").cast("string")
    has_bom = F.substring("content", 1, 3) == F.lit(codecs.BOM_UTF8)
    text = (
        F.when(F.col("encoding") != "UTF-8", F.decode("content", "ISO-8859-1"))
        .when(has_bom, F.substr("content", F.lit(4)).cast("string"))
        .otherwise(utf8_text)
    )
    encoding = F.when(F.is_valid_utf8(utf8_text) & is_utf8, "UTF-8").otherwise(
        "LATIN-1"
    )
    files = files.withColumn("encoding", encoding)
    files = with_pushdown_barrier(
        files, _lines=F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    )
    header = F.coalesce(split_fields(F.get("_lines", 0)), F.array())
    records = F.slice("_lines", 2, F.size("_lines"))
    return (
        with_pushdown_barrier(files, header=header)
        .withColumn("records", records)
        .drop("_lines")
    )


def parse_file_headers(
    files: DataFrame, entities: Iterable[Entity], is_utf8: Column | bool = True
) -> DataFrame:
    """Decode the given entities' files and validate their headers, returning one row per file.

    Adds ``entity``, the normalised header ``names``, the entity's ``declared`` columns, their
    ``positions`` in the header (0 if absent), and a ``refusal`` reason if the file is rejected.
    """
    entities = list(entities)
    entity_names = {entity.file_name: entity.name for entity in entities}
    columns_json = json.dumps(
        {entity.file_name: list(entity.columns) for entity in entities}
    )
    utf8_only = [entity.file_name for entity in entities if not entity.accepts_latin1]
    file_name = F.col("file_name")
    parsed_files = with_pushdown_barrier(
        decode_files(files.filter(file_name.isin(*entity_names)), is_utf8),
        entity=recode(file_name, entity_names),
        names=F.transform(
            "header", lambda field: to_snake_case(field, HEADER_OVERRIDES)
        ),
        declared=F.from_json(F.lit(columns_json), "map<string,array<string>>")[
            file_name
        ],
    )
    reject_reason = (
        F.when(F.size("records") == 0, "no_records")
        .when(file_name.isin(utf8_only) & (F.col("encoding") != "UTF-8"), "not_utf8")
        .when(F.size(F.array_except("names", "declared")) > 0, "undeclared_header")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "colliding_header")
    )
    positions = F.expr("transform(declared, name -> int(array_position(names, name)))")
    return with_pushdown_barrier(
        parsed_files, refusal=reject_reason, positions=positions
    )


def align_fields_to_schema(raw_fields: Column, positions: Column) -> Column:
    """Return a record's fields in schema order, with null for null tokens and missing columns."""

    def get_field(position: Column) -> Column:
        field = F.get(raw_fields, position - 1)
        return F.when(~field.isin(*NULL_TOKENS), field)

    return F.transform(positions, get_field)


def file_records(opened: DataFrame) -> DataFrame:
    """Explode the accepted files into one row per record.

    ``record`` holds the raw text. ``fields`` holds the result of ``align_fields_to_schema``, or
    null if the field count does not match the header.
    """
    records = opened.filter("refusal IS NULL").select(
        "entity",
        "file_id",
        "positions",
        F.size("names").alias("width"),
        F.posexplode("records").alias("index", "record"),
    )
    columns = ("entity", "file_id", "index + 1 AS record_no", "record", "fields")
    return add_parsed_fields(records).selectExpr(*columns)


def add_parsed_fields(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into ``fields``, using the ``width`` and ``positions`` of its header."""
    records = records.withColumn("as_written", split_fields(F.col("record")))
    fields = align_fields_to_schema(F.col("as_written"), F.col("positions"))
    return with_pushdown_barrier(
        records, fields=F.when(F.size("as_written") == F.col("width"), fields)
    )


def _build_strict_cast_sql(field_sql: str, data_type: str, number_symbols: str) -> str:
    """Build SQL casting a field to ``data_type``, or null if invalid. Stricter than Spark's casts."""
    if data_type in ("string", "binary"):
        return f"CAST({field_sql} AS {data_type})"
    if data_type.startswith("decimal"):
        scale = data_type.rstrip(")").partition(",")[2]
        pattern = rf"-?\d+(\.(?=\d)\d{{0,{scale}}}0*)?"
    else:
        pattern = _VALUE_PATTERNS[data_type]
    if number_symbols and pattern != _DATE_PATTERN:
        field_sql = f"translate({field_sql}, '{number_symbols}', '')"
    return rf"CASE WHEN {field_sql} RLIKE r'\A(?:{pattern})\z' THEN try_cast({field_sql} AS {data_type}) END"


def cast_and_validate_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Add the entity's typed columns, the number of ``invalid_values`` and a reject ``reason``.

    The reason is ``field_count``, ``invalid_value`` or ``missing_value``, or null if valid.
    """
    cast_exprs, invalid_flags = [], ["0"]
    for index, (name, data_type) in enumerate(entity.columns.items()):
        cast_exprs.append(
            f"{_build_strict_cast_sql(f'fields[{index}]', data_type, entity.number_symbols)} AS {name}"
        )
        if data_type != "string":
            invalid_flags.append(f"int(fields[{index}] IS NOT NULL AND {name} IS NULL)")
    null_checks = [
        "false",
        *(f"{name} IS NULL" for name in (*entity.key, *entity.required)),
    ]
    reason = (
        F.when(F.col("fields").isNull(), "field_count")
        .when(F.col("invalid_values") > 0, "invalid_value")
        .when(F.expr(" OR ".join(null_checks)), "missing_value")
    )
    typed_df = records.selectExpr(
        "*", f"inline(array(struct({', '.join(cast_exprs)})))"
    )
    typed_df = typed_df.withColumn("invalid_values", F.expr(" + ".join(invalid_flags)))
    return typed_df.withColumn("reason", reason)


def read_records(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's files in ``files`` into typed, validated records."""
    return cast_and_validate_records(
        file_records(parse_file_headers(files, [entity])), entity
    )


REJECT_COLUMNS = ("file_id", "record_no", "reason", "record", "fields")


def deduplicate_and_reject_conflicts(typed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the deduplicated rows to load, plus the rejected records with their ``reason``.

    Exact duplicates load once. Records that share a key but differ in any value are all rejected
    as a ``key_conflict``, since there is no way to tell which is correct. Records with the same
    key are compared by a 64-bit hash, so full rows are shuffled only if very many keys are
    duplicated. ``typed_df`` is computed once.
    """
    is_valid = F.col("reason").isNull()
    if not entity.key:
        if entity.keeps_copies:
            return typed_df
        materialized_df = materialize(typed_df)
        distinct_df = (
            materialized_df.filter(is_valid).select(*entity.columns).distinct()
        )
        return union_all([distinct_df, materialized_df.filter(~is_valid)])

    materialized_df = materialize(
        typed_df.withColumn("_row", F.monotonically_increasing_id())
    )
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*entity.columns, *map(F.isnull, entity.columns))
    duplicate_keys = (
        materialized_df.filter(is_valid)
        .groupBy(*entity.key)
        .agg(
            F.count("*").alias("records"),
            F.min("_row").alias("_first"),
            F.when(F.min(row_hash) != F.max(row_hash), "key_conflict").alias("_clash"),
        )
        .filter("records > 1")
        .drop("records")
    )
    return (
        materialized_df.join(materialize(duplicate_keys), list(entity.key), "left")
        .withColumn("reason", F.coalesce("reason", "_clash"))
        .filter("reason IS NOT NULL OR _first IS NULL OR _first = _row")
        .select(*typed_df.columns)
    )
