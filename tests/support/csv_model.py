"""Independent reference implementation of source file ingestion, using Python's csv module."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from martwright.sources.schemas import Entity

NULL_TOKENS = {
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
}
HEADER_OVERRIDES = {
    "companyname": "company_name",
    "territorydescription": "territory_description",
    "regiondescription": "region_description",
}


def read_file(content: bytes) -> tuple[str, list[str], list[list[str]]]:
    """Parse CSV bytes and return the detected encoding, header and records."""
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "LATIN-1", content.decode("latin-1")
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    return encoding, header, records


def column_name(header: str) -> str:
    """Normalize a CSV header to a snake_case column name."""
    name = header.partition("(")[0].strip() if "(" in header else header
    name = "_".join(re.split(r"[-\s./:]+", name))
    name = "_".join(
        re.split(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Za-z])(?=[iI][dD]$)", name)
    ).lower()
    return "_".join(re.split("_+", HEADER_OVERRIDES.get(name, name)))


def parse_typed_value(text: str, data_type: str, number_symbols: str):
    """Parse a raw field as `data_type`, raising ValueError if it is invalid or out of range."""
    if data_type in ("string", "binary"):
        return text if data_type == "string" else text.encode()
    if data_type == "boolean":
        return bool(["0", "1"].index(text))
    if data_type in ("date", "timestamp_ntz"):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{3})?)?", text, re.ASCII
        ):
            raise ValueError(text)
        timestamp = datetime.fromisoformat(text)
        return timestamp.date() if data_type == "date" else timestamp
    text = "".join(character for character in text if character not in number_symbols)
    if not re.fullmatch(
        r"-?[0-9]+" + ("" if "int" in data_type else r"(\.[0-9]+)?"), text
    ):
        raise ValueError(text)
    if data_type == "double":
        return float(text)
    if "int" in data_type:
        limit = 2**63 if data_type == "bigint" else 2**31
        value = int(text)
        is_representable = -limit <= int(text) < limit
    else:
        precision, scale = map(int, re.findall(r"\d+", data_type))
        value = Decimal(text)
        is_representable = abs(value) < 10 ** (precision - scale) and value == round(
            value, scale
        )
    if not is_representable:
        raise ValueError(text)
    return value


@dataclass
class Record:
    """A CSV record with its raw fields, parsed values and optional rejection reason."""

    file_id: int
    texts: dict
    values: dict
    invalid: int = 0
    reason: str | None = None


@dataclass
class IngestResult:
    """The result of ingesting one entity's files."""

    encodings: dict[int, str] = field(default_factory=dict)
    refused: set[int] = field(default_factory=set)
    records: list[Record] = field(default_factory=list)
    loaded: list[dict] = field(default_factory=list)

    def counts(self) -> tuple[int, int, int, int]:
        """Return the total, loaded, rejected and dropped duplicate record counts."""
        rejected = sum(record.reason is not None for record in self.records)
        total = len(self.records)
        loaded = len(self.loaded)
        return total, loaded, rejected, total - loaded - rejected


def _parse_record(
    file_id: int, columns: list[str], fields: list[str], entity: Entity
) -> Record:
    record = Record(
        file_id, dict.fromkeys(entity.columns), dict.fromkeys(entity.columns)
    )
    if len(fields) != len(columns):
        record.reason = "field_count"
        return record
    for name, text in zip(columns, fields):
        if text not in NULL_TOKENS:
            record.texts[name] = text
            try:
                record.values[name] = parse_typed_value(
                    text, entity.columns[name], entity.number_symbols
                )
            except ValueError:
                record.invalid += 1
    if record.invalid:
        record.reason = "invalid_value"
    elif any(record.values[name] is None for name in (*entity.key, *entity.required)):
        record.reason = "missing_value"
    return record


def ingest_files(files: list[dict], entity: Entity) -> IngestResult:
    """Parse, validate and deduplicate the records in all of an entity's files."""
    result = IngestResult()
    for file in files:
        if file["file_name"] != entity.file_name:
            continue
        encoding, header, records = read_file(file["content"])
        result.encodings[file["file_id"]] = encoding
        columns = [column_name(name) for name in header]
        is_supported_encoding = encoding == "UTF-8" or entity.accepts_latin1
        if (
            records
            and is_supported_encoding
            and len(set(columns) & set(entity.columns)) == len(columns)
        ):
            result.records += [
                _parse_record(file["file_id"], columns, row, entity) for row in records
            ]
        else:
            result.refused.add(file["file_id"])

    records_by_key = defaultdict(list)
    for record in result.records:
        if record.reason is None:
            records_by_key[
                tuple(record.values[n] for n in entity.key or entity.columns)
            ].append(record)
    for group in records_by_key.values():
        if all(record.values == group[0].values for record in group):
            result.loaded += [group[0].values] * (
                len(group) if entity.keeps_copies else 1
            )
        else:
            for record in group:
                record.reason = "key_conflict"
    return result
