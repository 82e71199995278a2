"""As-of joins that match rows to their nearest events in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.rows import distinct_rows, union_all


def with_nearest_events(
    df: DataFrame, events_df: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Add ``before`` and ``after`` structs holding the nearest events with the same join key.

    ``before`` is the last event at or before the row's time and ``after`` is the first later event.
    Events must be unique by key and time; an event with a null time sorts first. Rows with a null
    key or time get null for both structs.

    To avoid joining each row to every event for its key, the distinct row times are unioned with
    the events and sorted. A hot key's window then holds one entry per distinct time, not per row.
    """
    payload = F.struct(*(name for name in events_df.columns if name != key_col))
    lookup_times_df = distinct_rows(df.select(key_col, time_col).dropna())
    timeline_df = union_all(
        [events_df.select(key_col, time_col, payload.alias("_event")), lookup_times_df]
    )
    is_lookup = F.col("_event").isNull()
    running_window = Window.partitionBy(key_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_event = F.last("_event", ignorenulls=True)
    nearest_df = timeline_df.withColumns(
        {
            "before": last_event.over(running_window.orderBy(time_col, is_lookup)),
            "after": last_event.over(
                running_window.orderBy(F.desc(time_col), is_lookup.desc())
            ),
        }
    )
    return df.join(
        nearest_df.filter(is_lookup).drop("_event"), [key_col, time_col], "left"
    )
