"""Data product publishing: write the table, register it in the catalog and log the run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.mart import logged_run
from martwright.sources.store import Store


@dataclass(frozen=True)
class DataProduct:
    """A published aggregate, sorted by ``sorted_by`` ascending, then ``then_largest`` descending."""

    name: str
    description: str
    sorted_by: tuple[str, ...]
    then_largest: str

    @property
    def table(self) -> str:
        """The data product's table name in the store."""
        return f"products/{self.name}"

    @property
    def progress(self) -> str:
        """The name of the watermark tracking which star schema batches the data product includes."""
        return f"progress/{self.name}"

    def publish(
        self,
        store: Store,
        compute: Callable[[], DataFrame],
        watermark: str | None = None,
    ) -> DataFrame:
        """Overwrite the data product's table in a logged run, register it, and return it."""
        with logged_run(store, f"publish_{self.name}") as run:
            sorted_df = compute().orderBy(*self.sorted_by, F.desc(self.then_largest))
            with store.together() as transaction:
                write_result = transaction.replace(self.table, sorted_df)
                transaction.forget(self.progress)
                transaction.advance(self.progress, watermark)
            run.register(
                {self.table: self.description}, {self.table: write_result.rows}
            )
            run.count_rows({self.name: write_result.rows})
        return store.written(write_result)
