"""Test helpers for overriding Spark config, copying stores and injecting failures."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from martwright.sources.store import Store


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def copy_store(store: Store, folder: Path) -> Store:
    """Create an independent copy of a store under ``folder``."""
    shutil.copytree(store.root.removeprefix("file:"), folder / "copy")
    return Store(store.spark, str(folder / "copy"))


class Crash(Exception):
    """A simulated failure injected by a test."""


class CrashingStore(Store):
    """A store that raises ``Crash`` after writing a change to ``table`` but before publishing it.

    The first ``survives`` changes to that table are published normally.
    """

    def __init__(self, store: Store, table: str, survives: int = 0):
        super().__init__(store.spark, store.root)
        self._table, self._survives = table, survives

    def publish(self, *changes):
        tables_after = dict(tables_before := self._tables())
        for change in changes:
            change(tables_after)
        if tables_after.get(self._table) != tables_before.get(self._table):
            if not self._survives:
                raise Crash(self._table)
            self._survives -= 1
        super().publish(*changes)
