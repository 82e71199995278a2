"""Exact duplicates load once; records with the same key but different values are rejected."""

from collections import Counter

from martwright.sources.csv_files import deduplicate_and_reject_conflicts
from martwright.sources.schemas import FIRST_BATCH_ENTITIES


def test_only_differing_valid_records_are_key_conflicts(spark):
    [shippers] = [
        entity
        for entity in FIRST_BATCH_ENTITIES.values()
        if entity.file_name == "shippers.csv"
    ]
    duplicate_row = (1, "a", None, None)
    unique_row = (2, "b", "c", None)
    swapped_null_rows = [(3, "d", None), (3, "d", None), (3, None, "d")]
    same_concat_rows = [(4, "ef", "g"), (4, "e", "fg")]
    empty_vs_null_rows = [(5, "h", ""), (5, "h", None)]
    conflicts = [*swapped_null_rows, *same_concat_rows, *empty_vs_null_rows]
    invalid_rows = [
        (2, None, "i", "missing_value"),
        *[(1, None, "j", "missing_value")] * 2,
    ]
    rows = [
        *[duplicate_row] * 50,
        unique_row,
        *((*row, None) for row in conflicts),
        *invalid_rows,
    ]
    schema = "shipper_id bigint, company_name string, phone string, reason string"
    result_df = deduplicate_and_reject_conflicts(
        spark.createDataFrame(rows, schema), shippers
    )
    expected = [
        duplicate_row,
        unique_row,
        *((*row, "key_conflict") for row in conflicts),
        *invalid_rows,
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
