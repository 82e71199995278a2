"""CSV extracts for dashboards and spreadsheets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from martwright.sources.store import Store

# Shared by the writer and the reader, so that text round-trips unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


def get_extract_folder(store: Store, name: str) -> str:
    """Return the fixed folder from which dashboards read the extract ``name``."""
    return f"{store.root}/extracts/{name}"


def export_csv(
    store: Store, name: str, df: DataFrame, separator: str = ","
) -> DataFrame:
    """Overwrite the extract's folder with ``df`` as CSV with a header, and read it back.

    Nulls and empty strings are both written as empty fields. Files are written to a staging path
    and moved into place once complete. The previous export is kept in ``<root>/extract_archive``.
    """
    options = {**_CSV_OPTIONS, "sep": separator}
    folder = get_extract_folder(store, name)
    staging_path, archive_path = (
        f"{store.root}/extract_archive/{name}/{uuid.uuid4().hex}" for _ in range(2)
    )
    df.write.options(**options).csv(staging_path)
    if store.files.exists(folder):
        store.files.move(folder, archive_path)
    store.files.move(staging_path, folder)
    return store.spark.read.schema(df.schema).options(**options).csv(folder)
