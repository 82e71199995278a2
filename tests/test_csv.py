"""Tests for reading and writing CSV. All file contents are synthetic, some deliberately malformed."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader

from martwright.functions.text import to_snake_case
from martwright.runtime import materialize
from martwright.sources import csv_files, csv_folder, csv_lines
from martwright.sources.csv_extracts import export_csv, get_extract_folder
from martwright.sources.schemas import HEADER_OVERRIDES, SHIPPER, Entity
from tests.support.compare import assert_rows_equal
from tests.support.datasets import create_arrow_table, create_df, make_landing_rows
from tests.support.sessions import with_settings

STRING_PAIR_ENTITY = Entity("pairs", "t.csv", {"a": "string", "b": "string"})
SPECIAL_CHAR_TEXT = st.text(
    alphabet='a ,;"\\\r\n\t#é🍋\x00\x85\N{LINE SEPARATOR}', max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def create_landing_files_df(spark, *contents):
    rows = make_landing_rows([("t.csv", content) for content in contents])
    return spark.createDataFrame(create_arrow_table("landing_files", rows))


def write_and_read_csv_files(spark, folder, entity, *contents):
    """Write each content as a file in its own sender folder and read back the typed records."""
    for index, content in enumerate(contents):
        (folder / f"office [{index}]").mkdir()
        data = content.encode() if isinstance(content, str) else content
        (folder / f"office [{index}]" / entity.file_name).write_bytes(data)
    headers_df = csv_folder.parse_listed_file_headers(
        csv_folder.list_landing_files(spark, str(folder)), [entity]
    )
    return csv_files.cast_and_validate_records(
        csv_folder.listed_records(materialize(headers_df)), entity
    )


@HYPOTHESIS_SETTINGS
@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=60, max_size=120
    )
)
def test_special_characters_round_trip_through_stdlib_csv_writer(
    spark, tmp_path_factory, rows
):
    files = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([("a", "b"), *rows])
        files.append(buffer.getvalue())
    for records_df in (
        csv_files.read_records(
            create_landing_files_df(spark, *files), STRING_PAIR_ENTITY
        ),
        write_and_read_csv_files(
            spark, tmp_path_factory.mktemp("files"), STRING_PAIR_ENTITY, *files
        ),
    ):
        assert_rows_equal(
            records_df.select("a", "b"), [(a or None, b or None) for a, b in rows] * 2
        )


def test_special_characters_round_trip_through_csv_export(spark, store):
    tokens = ["", "NULL", *'a ;,"\\\r\n\t#🍋\x00\N{BYTE ORDER MARK}']
    texts = [
        first + second + third
        for first in tokens
        for second in tokens
        for third in tokens
    ]
    rows = [(row_id, text, text) for row_id, text in enumerate([None, *texts])]
    exported_df = export_csv(
        store, "extract", create_df(spark, "id int, a string, b string", rows), ";"
    )
    assert_rows_equal(exported_df, [(n, a or None, b or None) for n, a, b in rows])


def test_extract_folder_contains_only_latest_export(spark, store):
    for ids_df in (spark.range(5), spark.range(7, 9, numPartitions=1)):
        export_csv(store, "ids", ids_df)
    extract_df = spark.read.csv(
        get_extract_folder(store, "ids"), header=True, recursiveFileLookup=True
    )
    assert_rows_equal(extract_df, [("7",), ("8",)])


def test_stray_quotes_and_carriage_returns_are_read_literally(spark):
    content = 'a,b\n5" pipe,x\n\r\n\n6" pipe,y\rz\n"never closed,w'
    records_df = csv_files.read_records(
        create_landing_files_df(spark, content), STRING_PAIR_ENTITY
    )
    expected = [('5" pipe', "x"), ('6" pipe', "y\rz"), ('"never closed', "w")]
    assert_rows_equal(records_df.select("a", "b"), expected)


def test_long_quoted_field_is_not_truncated(spark):
    text = 'say "hi",\n' * 100_000
    content = 'b,a\nx,"' + text.replace('"', '""') + '"\n'
    records_df = csv_files.read_records(
        create_landing_files_df(spark, content), STRING_PAIR_ENTITY
    )
    assert records_df.select("a", "b").collect() == [(text, "x")]


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "int",
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1.0", "１"],
        ),
        (
            "decimal(5,4)",
            {
                "-9.9999": Decimal("-9.9999"),
                "00.100000": Decimal("0.1"),
                "1": Decimal(1),
            },
            ["10", "0.00001", ".5", "1.", "1e0"],
        ),
        ("double", {"-1.5": -1.5}, ["Infinity", "1d", "9" * 400]),
        ("boolean", {"0": False, "1": True}, ["true", "2"]),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2024-01-01 23:59:59.999": date(2024, 1, 1),
            },
            [
                "2023-02-29",
                "2024-1-1",
                "2024-01-01 24:00:00",
                "2024-01-01T00:00:00",
                "2024",
            ],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["0000-01-01"],
        ),
    ],
)
def test_values_are_cast_strictly(spark, kind, valid, invalid):
    content = "\n".join(["a", *valid, *invalid])
    records_df = csv_files.read_records(
        create_landing_files_df(spark, content), Entity("t", "t.csv", {"a": kind})
    )
    expected = [(text, value, None) for text, value in valid.items()]
    expected += [(text, None, "invalid_value") for text in invalid]
    assert_rows_equal(records_df.select("record", "a", "reason"), expected)


def test_headers_are_normalized_to_snake_case(spark):
    expected_names = {
        "categoryID": "category_id",
        "Density (P/Km2)": "density",
        "Capital/Major City": "capital_major_city",
        "Population: Labor force participation (%)": "population_labor_force_participation",
        "shipperid": "shipper_id",
        "ORDER.ID": "order_id",
        "CompanyName": "company_name",
        "COMPANYNAME": "company_name",
        "Co2-_Emissions ": "co2_emissions_",
        "paid": "pa_id",
    }
    headers_df = create_df(spark, "header string", zip(expected_names))
    assert_rows_equal(
        headers_df.select("header", to_snake_case("header", HEADER_OVERRIDES)),
        expected_names.items(),
    )
    unsplit_df = headers_df.filter("header = 'paid'").select(
        to_snake_case("header", split_id=False)
    )
    assert_rows_equal(unsplit_df, [("paid",)])


def test_single_line_records_are_partitioned_and_encoding_is_detected_from_whole_file(
    spark, tmp_path
):
    lines = [
        "shipperID,companyName",
        *(f'{n},"a,{n}"' for n in range(5000)),
        "5000,München",
    ]
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        records_df = write_and_read_csv_files(
            spark, tmp_path, SHIPPER, "\r\n".join(lines).encode("latin-1")
        )
        rows = records_df.selectExpr(
            "shipper_id", "company_name", "spark_partition_id()"
        ).collect()
    assert sorted(row[:2] for row in rows) == [
        *((n, f"a,{n}") for n in range(5000)),
        (5000, "München"),
    ]
    assert len({row[2] for row in rows}) > 5


def test_folder_read_supports_multiline_header(spark, tmp_path):
    records_df = write_and_read_csv_files(
        spark, tmp_path, STRING_PAIR_ENTITY, '\n"B\n(unit)",a\nx,"y\r\nz"\r\nw,\n'
    )
    assert_rows_equal(records_df.select("a", "b"), [("y\r\nz", "x"), (None, "w")])


@pytest.mark.parametrize(
    "line_ends", [["\n"], ["\r\n"], ["\n", "\r\n", "\n\r\n"]], ids=repr
)
def test_folder_read_preserves_quoted_line_breaks_for_any_line_ending(
    spark, tmp_path, line_ends
):
    rng = random.Random(0)
    texts = ["", "a", " a ", "a,b", '"', 'a""', "\n", "a\r\nb", "\ra", "\n\n", "\\"]
    texts += ["a\r", "\r"] if len(line_ends) == 1 else []
    rows = [("a", "b"), *product(texts, repeat=2)]

    def format_field(text):
        needs_quotes = set(text) & set('",\r\n') or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    content = "".join(
        ",".join(map(format_field, row)) + rng.choice(line_ends) for row in rows
    )
    records_df = write_and_read_csv_files(spark, tmp_path, STRING_PAIR_ENTITY, content)
    assert_rows_equal(
        records_df.select("a", "b", "reason"),
        [(a or None, b or None, None) for a, b in rows[1:]],
    )


def test_file_with_multiline_records_is_partitioned_in_every_scan(
    spark, tmp_path, monkeypatch
):
    partition_counts = []

    def spy_on(read_method):
        def wrapper(*args, **kwargs):
            df = read_method(*args, **kwargs)
            partition_counts.append(df.rdd.getNumPartitions())
            return df

        return wrapper

    for method_name in ("csv", "text"):
        monkeypatch.setattr(
            DataFrameReader, method_name, spy_on(getattr(DataFrameReader, method_name))
        )
    company_names = {n: f"Mü\n{n},x" if n % 3 else "plain" for n in range(3000)} | {
        7: "8,long\n" * 4000
    }
    lines = [
        "shipperID,companyName",
        *(f'{n},"{name}"' for n, name in company_names.items()),
    ]
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        records_df = write_and_read_csv_files(
            spark, tmp_path, SHIPPER, "\r\n".join(lines).encode("latin-1")
        )
        assert_rows_equal(
            records_df.select("shipper_id", "company_name"), company_names.items()
        )
    assert min(partition_counts) > 5


def test_folder_read_matches_table_read_across_split_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_lines, "_LINES_PER_PIECE", 3)
    rng = random.Random(1)
    tokens = ['"', '"', ",", ",", "\n", "\n", "\r\n", "\r", "é", '""', " "]
    files = [
        "\n" * n + "a,b\n" + "".join(rng.choices(tokens, k=300)) + 'x"\n'
        for n in range(12)
    ]
    files.append('a,b\n"one\ntwo",x\n"never closed,y\n' + "v,w\n" * 99)
    expected_df = csv_files.read_records(
        create_landing_files_df(spark, *files), STRING_PAIR_ENTITY
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        records_df = write_and_read_csv_files(
            spark, tmp_path, STRING_PAIR_ENTITY, *files
        ).select("a", "b", "reason")
    assert_rows_equal(records_df, expected_df.select(*records_df.columns).collect())
