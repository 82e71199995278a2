"""SCD Type 2 history: add a version of a dimension member when a tracked attribute changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import local_time
from martwright.functions.text import null_to_empty
from martwright.operators.rows import get_latest_records, union_all


@dataclass(frozen=True)
class Scd2History:
    """SCD Type 2 versioning for a single dimension.

    A version has the natural ``key``, a ``version`` number, the ``attributes``, an inclusive
    validity period (``valid_from``, ``valid_to``, ``is_current``) and the timestamp of the batch
    that created it (``loaded_at``, null for the initial load). Updates have the key, the
    attributes, ``loaded_at`` and ``row_id``. Change detection compares only the ``tracked`` string
    attributes and treats null as an empty string.
    """

    key: str
    attributes: Sequence[str]
    tracked: Sequence[str]

    def first_versions(self, members: DataFrame, load_date: date) -> DataFrame:
        """Create version 1 of each member, valid from ``load_date``, dropping duplicate rows."""
        return (
            members.select(self.key, *self.attributes)
            .distinct()
            .select(
                self.key,
                F.lit(1).alias("version"),
                *self.attributes,
                F.lit(load_date).alias("valid_from"),
                F.lit(None).cast("date").alias("valid_to"),
                F.lit(True).alias("is_current"),
                local_time(None).alias("loaded_at"),
            )
        )

    def batch_winners(self, updates: DataFrame, *extra_columns: str) -> DataFrame:
        """Deduplicate updates per member and batch, keeping the highest ``row_id``."""
        keyed = updates.dropna(subset=self.key)
        rows = keyed.select(
            self.key, "loaded_at", "row_id", *self.attributes, *extra_columns
        )
        return get_latest_records(rows, [self.key, "loaded_at"], ["row_id"])

    def extend(self, current: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the ``current`` versions, expired where superseded, plus the new versions.

        Any number of later batches is applied in one pass. A no-op update has the same tracked
        values as the previous version, so comparing each row with its predecessor finds the same
        changes as merging batch by batch. A member's window partition holds one row per batch.
        ``is_new`` distinguishes new versions from existing ones.
        """
        timeline = union_all([current, self.batch_winners(updates)])
        change_rows = timeline.withColumn("_opens", self._changes(self.tracked)).filter(
            "_opens"
        )
        return self._as_versions(change_rows).select(*current.columns, "is_new")

    def extend_with_patches(
        self, current: DataFrame, updates: DataFrame, column: str
    ) -> DataFrame:
        """Like ``extend``, but an ``is_patch`` update first overwrites ``column`` in place.

        The patch applies to the version that is current before the update, so a patched value alone
        does not create a version. Each version lists the ``patches`` that changed it, with their
        batch and their old and new values.
        """
        window = Window.partitionBy(self.key).orderBy("loaded_at")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        is_patch = F.coalesce("is_patch", F.lit(False))
        value = F.col(column)
        other_tracked = [name for name in self.tracked if name != column]
        starts_version = self._changes(other_tracked) | (
            ~is_patch & self._changes([column])
        )
        written = F.when(F.col("_opens") | is_patch, F.struct(value))
        previous = F.last(written, ignorenulls=True).over(preceding_window)
        patch = F.struct(
            "loaded_at", previous[column].alias("old_value"), value.alias("new_value")
        )
        timeline = (
            union_all([current, self.batch_winners(updates, "is_patch")])
            .withColumn("_opens", starts_version)
            .withColumn(
                "_patch", F.when(is_patch & ~previous[column].eqNullSafe(value), patch)
            )
            .withColumn("_patch", F.lead("_patch").over(window))
            .withColumn("_span", F.count_if("_opens").over(window))
        )
        patches = F.array_sort(
            F.collect_list("_patch").over(Window.partitionBy(self.key, "_span"))
        )
        change_rows = timeline.withColumn("patches", patches).filter("_opens")
        final_value = F.coalesce(
            F.try_element_at("patches", F.lit(-1))["new_value"], value
        )
        versions = self._as_versions(change_rows.withColumn(column, final_value))
        return versions.select(*current.columns, "is_new", "patches")

    def as_before(self, versions: DataFrame, batch: Column) -> DataFrame:
        """Return the versions created before ``batch``, making each member's latest one current."""
        older = versions.filter(
            F.col("loaded_at").isNull() | (F.col("loaded_at") < batch)
        )
        is_last = F.col("version") == F.max("version").over(
            Window.partitionBy(self.key)
        )
        validity_columns = {
            "is_current": is_last,
            "valid_to": F.when(~is_last, F.col("valid_to")),
        }
        return older.withColumns(validity_columns)

    def _changes(self, columns: Sequence[str]) -> Column:
        """True if a row is its member's first or differs from the previous row in ``columns``."""
        state = F.struct(*(null_to_empty(name) for name in columns))
        window = Window.partitionBy(self.key).orderBy("loaded_at")
        return ~state.eqNullSafe(F.lag(state).over(window))

    def _as_versions(self, change_rows: DataFrame) -> DataFrame:
        """Assign version numbers and validity periods to the rows that start a version."""
        window = Window.partitionBy(self.key).orderBy("loaded_at")
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        version_offset = F.coalesce(
            F.first("version").over(running_window) - 1, F.lit(0)
        )
        next_start = F.lead("loaded_at").over(window).cast("date")
        return change_rows.withColumns(
            {
                "is_new": F.col("version").isNull(),
                "version": version_offset + F.row_number().over(window),
                "valid_from": F.coalesce("valid_from", F.col("loaded_at").cast("date")),
                "valid_to": F.date_sub(next_start, 1),
                "is_current": next_start.isNull(),
            }
        )

    def differences(self, old: str, new: str) -> Column:
        """Return an array of the tracked fields that differ between two struct columns.

        Each element has ``column_name``, ``old_value`` and ``new_value``; elements are sorted by
        ``column_name``.
        """
        fields = ", ".join(
            f"struct('{name}' AS column_name, {old}.{name} AS old_value, {new}.{name} AS new_value)"
            for name in sorted(self.tracked)
        )
        return F.filter(
            F.expr(f"array({fields})"),
            lambda field: null_to_empty(field["old_value"])
            != null_to_empty(field["new_value"]),
        )

    def preview(self, current: DataFrame, updates: DataFrame) -> DataFrame:
        """Classify each member's latest update as ``new``, ``changed`` or ``unchanged``."""
        state = F.struct(*self.tracked)
        keyed = updates.dropna(subset=self.key)
        rows = keyed.select(self.key, "loaded_at", "row_id", state.alias("_new"))
        compared = get_latest_records(rows, [self.key], ["loaded_at", "row_id"]).join(
            current.select(self.key, state.alias("_old")), self.key, "left"
        )
        is_new = F.col("_old").isNull()
        changed = self.differences("_old", "_new")["column_name"]
        action = (
            F.when(is_new, "new")
            .when(F.size(changed) > 0, "changed")
            .otherwise("unchanged")
        )
        return compared.select(
            self.key,
            "row_id",
            action.alias("action"),
            F.when(is_new, F.array()).otherwise(changed).alias("changed_columns"),
        )

    def field_changes(self, versions: DataFrame) -> DataFrame:
        """Return one row per version and tracked field that changed since the previous version."""
        state = F.struct(*self.tracked)
        previous = F.lag(state).over(Window.partitionBy(self.key).orderBy("version"))
        pairs = versions.withColumns({"_old": previous, "_new": state}).filter(
            "_old IS NOT NULL"
        )
        return pairs.select(
            self.key, "version", F.inline(self.differences("_old", "_new")), "loaded_at"
        )

    def faults(self, versions: DataFrame) -> DataFrame:
        """Count each member's ``versions``, ``current_versions`` and ``inverted_versions``."""
        return versions.groupBy(self.key).agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_versions"),
            F.count_if(has_inverted_validity()).alias("inverted_versions"),
        )


def has_inverted_validity() -> Column:
    """True if a version ends before it starts, e.g. when it is superseded on its first day."""
    return F.col("valid_from") > F.col("valid_to")
