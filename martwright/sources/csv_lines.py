"""Assemble CSV lines into records in parallel, without reading each file sequentially.

Whether a line ends inside quotes depends only on the line and on whether it started inside quotes.
Each chunk of a file is therefore evaluated for both initial states, and one summary row per chunk
determines which applies. Only the state flags are sorted, and only multiline records are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.runtime import materialize, estimate_partition_count

_LINES_PER_PIECE = 16_384
_CHUNK_KEY = ["file_id", "block", "piece"]

# As in ``csv_files``, a quote opens quoted text only at the start of a field.
_CLOSING_QUOTE_PATTERN = r'(?:[^"]++|"")*+"'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,])"{_CLOSING_QUOTE_PATTERN}|(?<=[^,])")*+"'
)

# Whether a range of lines ends inside quotes, given that it starts outside or inside them.
_QUOTE_STATE_COLUMNS = ("from_plain", "from_quoted")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return the ``file_id`` and text of each ``record``, skipping headers and empty lines.

    ``lines`` must come directly from a file scan, with each line's ``file_id``, its ``value`` up to
    the line feed, and the offset of the ``block`` it was read from.
    """
    value = F.col("value")
    line_metadata = {
        "place": F.monotonically_increasing_id(),
        "from_plain": value.rlike(_UNCLOSED_QUOTE_PATTERN),
        "from_quoted": F.concat(F.lit('"'), value).rlike(_UNCLOSED_QUOTE_PATTERN),
        "closes": value.rlike(rf"\A{_CLOSING_QUOTE_PATTERN}"),
        "has_text": ~value.isin("", "\r"),
    }
    flagged_lines = materialize(lines.withColumns(line_metadata))
    fragments = materialize(_find_record_fragments(flagged_lines.drop("value")))
    single_line_df = (
        flagged_lines.filter("has_text")
        .join(fragments, "place", "left_anti")
        .select("file_id", "value")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "value")))[
        "value"
    ]
    multiline_df = (
        flagged_lines.join(fragments, "place")
        .groupBy("file_id", "number")
        .agg(
            F.array_join(sorted_lines, "\n").alias("value"),
            F.bool_or("is_header").alias("is_header"),
        )
        .filter("NOT is_header")
    )
    records = single_line_df.union(multiline_df.select(*single_line_df.columns))
    return records.select(
        "file_id", F.regexp_replace(value, r"\r\z", "").alias("record")
    )


def _find_record_fragments(lines: DataFrame) -> DataFrame:
    """Find each file's first non-empty line and all lines of multiline records.

    Lines of the same multiline record share a ``number``.
    """
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("place")
    chunked_lines = lines.withColumn("piece", F.expr(f"place div {_LINES_PER_PIECE}"))
    line_states = _propagate_quote_state(
        chunked_lines.repartition(estimate_partition_count(lines), *_CHUNK_KEY),
        chunk_window,
    )
    ends_quoted = F.expr("if(begins_quoted, from_quoted, from_plain)")
    begins_quoted = F.coalesce(F.lag(ends_quoted).over(chunk_window), "begins_quoted")
    is_closed = F.expr(
        "closes_later OR place <= last_closing"
    )  # An unclosed quote is a literal
    record_number = F.col("records_before") + F.count_if(~ends_quoted).over(
        _preceding_rows_window(chunk_window)
    )
    return (
        line_states.join(F.broadcast(_compute_chunk_contexts(line_states)), _CHUNK_KEY)
        .select(
            "place",
            F.when((begins_quoted | ends_quoted) & is_closed, record_number).alias(
                "number"
            ),
            F.col("place").eqNullSafe(F.col("header")).alias("is_header"),
        )
        .filter("number IS NOT NULL OR is_header")
    )


def _compute_chunk_contexts(line_states: DataFrame) -> DataFrame:
    """Return one row per chunk, with the parsing context derived from the file's other chunks."""
    chunks = line_states.groupBy(*_CHUNK_KEY).agg(
        *(F.max_by(name, "place").alias(name) for name in _QUOTE_STATE_COLUMNS),
        *(
            F.count_if(~F.col(name)).alias(f"records_{name}")
            for name in _QUOTE_STATE_COLUMNS
        ),
        F.expr("min(if(has_text, place, NULL)) AS first_text"),
        F.expr("max(if(closes, place, NULL)) AS last_closing"),
    )
    asc_window = Window.partitionBy("file_id").orderBy("block", "piece")
    desc_window = Window.partitionBy("file_id").orderBy(
        F.desc("block"), F.desc("piece")
    )
    record_count = F.expr("if(begins_quoted, records_from_quoted, records_from_plain)")
    no_text_before = F.count("first_text").over(_preceding_rows_window(asc_window)) == 0
    return (
        _propagate_quote_state(chunks, asc_window)
        .withColumn("begins_quoted", F.lag("from_plain", 1, False).over(asc_window))
        .select(
            *_CHUNK_KEY,
            "begins_quoted",
            "last_closing",
            F.coalesce(
                F.sum(record_count).over(_preceding_rows_window(asc_window)), F.lit(0)
            ).alias("records_before"),
            F.when(no_text_before, F.col("first_text")).alias("header"),
            (
                F.count("last_closing").over(_preceding_rows_window(desc_window)) > 0
            ).alias("closes_later"),
        )
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``_QUOTE_STATE_COLUMNS`` with the cumulative state over ``window``.

    Each row either resets the state to a fixed value, toggles it, or leaves it unchanged.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    from_plain, from_quoted = map(F.col, _QUOTE_STATE_COLUMNS)
    toggle_count = F.count_if(from_plain & ~from_quoted).over(running_window)
    is_toggled = F.col("_reversals") % 2 == 1
    base_state = F.last(
        F.when(from_plain == from_quoted, from_plain != is_toggled), ignorenulls=True
    ).over(running_window)
    end_states = {
        name: F.coalesce("_settled", F.lit(initial_state)) != is_toggled
        for name, initial_state in zip(_QUOTE_STATE_COLUMNS, (False, True), strict=True)
    }
    state_df = df.withColumn("_reversals", toggle_count).withColumn(
        "_settled", base_state
    )
    return state_df.withColumns(end_states).drop("_reversals", "_settled")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
