"""Helpers for building small source datasets for tests.

All names, addresses and files are synthetic, and much of the text is deliberately malformed.
Values are drawn from small pools, so duplicates, ties, key conflicts and orphaned ids are common.
"""

from __future__ import annotations

import csv
import io
import os
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright.operators.rows import create_literal_df
from martwright.sources.schemas import (
    DELTA_BATCH_ENTITIES,
    FIRST_BATCH_ENTITIES,
    LOCATION_COLUMNS,
    SHIP_TO_COLUMNS,
    SOURCE_SCHEMAS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
    "array<string>": pa.list_(pa.string()),
}

TEXTS = [
    None,
    "",
    " ",
    "\t",
    "Oak",
    "oak ",
    'say "hi"; ok',
    "a,b\\",
    "two\r\nlines",
    "Ünï🍋",
    "ｚ\r",
]
COUNTRIES = [
    None,
    "",
    "UK",
    "United Kingdom",
    "USA",
    "usa",
    "Ireland",
    "Germany",
    " Germany",
]
COUNTRIES += [
    "Germnay",
    "France",
    "AUSTRALIA",
    "Gree",
    "Atlantis",
    "Côte d'Or",
    "Cote d'Or",
    "%",
]
CITIES = [None, "", "Bonn", "Bonn", "bonn", "Lyon", "then", "🍋", "ｚ"]
REGIONS = [None, None, "", " ", "North", "South"]
POSTAL_CODES = [None, "", " ", "05021", "05021", "05022", "Å123", "1/2", "123\n"]
DAYS = [None, date(2020, 2, 29), date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 9)]
DAYS += [date(2024, 1, 10), date(2024, 3, 10)]
BATCH_TIMESTAMPS = [
    datetime(2024, 1, 1, 19),
    datetime(2024, 1, 10),
    datetime(2024, 1, 10, 6, 0, 0, 500_000),
    datetime(2024, 1, 20),
    datetime(2024, 1, 30),
    datetime(
        2024, 3, 10, 2, 30
    ),  # Falls in the DST gap of the test session's time zone
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from tuples. Columns in ``schema`` must be separated by ", "."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def create_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Create an Arrow table with a source table's schema. Columns missing from a row are null."""
    fields = (column.split() for column in SOURCE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def get_dataset_folder(dataset_name: str) -> str:
    """Return the path of a dataset under ``TEST_DATA_DIR``, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_landing_rows(files: Sequence[tuple[str, str | bytes]]) -> list[dict]:
    """Build ``landing_files`` rows from (file name, content) pairs."""
    return [
        {
            "file_id": file_id,
            "sender": "office",
            "file_name": name,
            "received_at": datetime(2024, 2 if "delta" in name else 1, 1, 8),
            "content": content.encode() if isinstance(content, str) else content,
        }
        for file_id, (name, content) in enumerate(files, 1)
    ]


class _DatasetGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.customer_ids = "ALFA,alfa,ALFA ,,BRAVO,ＤＥＬ,🍋,ECHO,FOX,GOLF".split(",")

    def money(self, *values) -> Decimal | None:
        value = self.pick(values)
        return None if value is None else Decimal(value)

    def place(self, columns=LOCATION_COLUMNS) -> dict:
        addresses = [None, "", "1 Oak Road", "1 Oak Road", "2 Elm Row"]
        value_pools = (
            addresses,
            CITIES,
            REGIONS,
            POSTAL_CODES,
            COUNTRIES + ["UK", "Germany"] * 6,
        )
        return dict(zip(columns, map(self.pick, value_pools)))

    def contact(self) -> dict:
        return {
            "company_name": self.pick([*TEXTS[1:], "A. & B. Émporium of Everything"]),
            "contact_name": self.pick(TEXTS),
            "contact_title": self.pick([None, "", "Buyer", "BUYER", "Buyer ", "Chief"]),
            "phone": self.pick([None, " ", "+1 (000) 555-0100", "555", "000.555.0100"]),
            "fax": self.pick([None, "", " ", "555-0199"]),
            **self.place(),
        }

    def header(self, order_id, customer_ids) -> dict:
        return {
            "order_id": order_id,
            "customer_id": self.pick([None, "NOBODY", *customer_ids]),
            "employee_id": self.pick([None, 99, *range(1, 7), *range(1, 15)]),
            **{
                name: self.pick(DAYS)
                for name in ("order_date", "required_date", "shipped_date")
            },
            "ship_via": self.pick([None, 9, *[1, 2] * 6]),
            "freight": self.money(
                None, "0", "-1", "1", "2", "3", "10.01", "9999999999.99"
            ),
            "ship_name": self.pick(TEXTS),
            **self.place(SHIP_TO_COLUMNS),
        }

    def line(self, order_id, product_id) -> dict:
        return {
            "order_id": order_id,
            "product_id": product_id,
            "unit_price": self.money("0", "0.01", *["3", "3.30"] * 6, "900"),
            "quantity": self.pick([0, 1, 1, 2, 2, 3, 3, 1001]),
            "discount": self.money("0", "0", "0", "0.3333", "0.5", "1", "1.5"),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def first_batch(self) -> dict[str, list[dict]]:
        manager_ids = [None, 1, 2, 3, 4, 5, 7, 9, 10, 8, 8, 11, 77, 13]
        timestamps = [
            None,
            datetime(1948, 12, 8),
            datetime(1992, 5, 1, 12),
            BATCH_TIMESTAMPS[-1],
        ]
        line_keys = {
            (self.random.randint(1, 125), self.random.randint(1, 9)) for _ in range(400)
        }
        code_lists = {
            "category": [("Tea", "hot"), ("Tea", None), ("", "nameless")],
            "shipper": [("Fast; Ltd", None), ("Slow", "555")],
            "sales_region": [("East", None)],
            "territory": [
                ("01", "bad", 7),
                ("01", "good", 1),
                ("1", None, None),
                ("02", "x", 7),
            ],
            "country_region": [
                ("", "Nowhere"),
                ("France", ""),
                ("US", "North America"),
                ("Germany", "Europe"),
                ("Germany", "Again"),
                ("UK", "Isles"),
                ("Australia", "Oceania"),
            ],
        }
        return {
            "customers": self.with_copies(
                [
                    {"customer_id": customer_id, **self.contact()}
                    for customer_id in self.customer_ids
                ]
                + [{"customer_id": f"C{n}", **self.contact()} for n in range(60)]
            ),
            "order_headers": self.with_copies(
                [self.header(n, self.customer_ids) for n in range(1, 121)]
            ),
            "order_details": self.with_copies(
                [self.line(*key) for key in sorted(line_keys)]
            ),
            "products": [
                {
                    "product_id": n,
                    "product_name": self.pick(TEXTS[1:]),
                    "supplier_id": [None, 50, -3, 1, 1, 2, 2, 3][n - 1],
                    "category_id": [1, 1, None, 8, 1, 2, 3, 2][n - 1],
                    "unit_price": self.money(None, "1.50"),
                    "units_in_stock": 5 if n == 1 else None,
                    "discontinued": self.pick([None, True, False]),
                }
                for n in range(1, 9)
            ],
            "suppliers": [
                {
                    "supplier_id": n,
                    "home_page": self.pick([None, None, "", " "]),
                    **self.contact(),
                }
                for n in range(-9, 20)
            ],
            "employees": [
                {
                    "employee_id": n,
                    "first_name": self.pick(TEXTS[1:]),
                    "last_name": self.pick(TEXTS[1:]),
                    "title": self.pick(TEXTS),
                    "title_of_courtesy": self.pick([None, "", "Mx.", "Dr.", "dr."]),
                    "birth_date": self.pick(timestamps),
                    "hire_date": self.pick(timestamps),
                    "reports_to": manager_id,
                    "territory_ids": self.pick(
                        [None, [], [None, "01", "01"], ["1", "02", "03"]]
                    ),
                    **self.place(),
                }
                for n, manager_id in enumerate(manager_ids, 1)
            ],
            "country_stats": self.with_copies(
                [
                    {
                        "country": country,
                        "largest_city": self.pick([None, "", "Athens", "Greater Bonn"]),
                        "currency_code": self.pick([None, "EUR", "eur"]),
                        "density": self.pick([None, 1.5, 240.0]),
                        "gdp": self.pick(
                            [None, 5000.0, 10050.0, 20025.0, 50000.0, 60050.0]
                        ),
                        "minimum_wage": self.pick([None, None, None, 0.0, 9.5]),
                    }
                    for country in (None, "", "Germany", "Germany", "France ", "Greece")
                    + ("Côte d'Or", "United Kingdom", "United Kingdom", "US", "UA")
                ]
            ),
            "code_lists": [
                dict(
                    zip(
                        ("list_name", "id", "name", "detail", "parent_id"),
                        (name, n, *entry),
                    )
                )
                for name, entries in code_lists.items()
                for n, entry in enumerate(entries, 1)
            ],
        }

    def deltas(self, customers: list[dict]) -> dict[str, list[dict]]:
        customer_ids = [*self.customer_ids[:6], *(f"NEW{n}" for n in range(14))]
        customers_by_id = {row["customer_id"]: row for row in customers}
        updates = []
        for _ in range(70):
            key = self.pick([None, *customer_ids])
            row = customers_by_id.setdefault(
                key, {"customer_id": key, **self.contact()}
            )
            column = self.pick(
                ["company_name", "region", "region", "country", "city", "fax"]
            )
            updates.append({**row, column: self.contact()[column]})
        order_ids = [None, *range(105, 135)]
        lines = [
            self.line(self.pick(order_ids), self.pick(range(3, 10))) for _ in range(600)
        ]
        for line in lines[:40]:
            line[self.pick(list(line))] = None
        tables = {
            "customers_delta": updates,
            "order_headers_delta": [
                self.header(self.pick(order_ids), customer_ids) for _ in range(170)
            ],
            "order_details_delta": lines,
        }
        for key, rows in tables.items():
            load_times = (
                BATCH_TIMESTAMPS[:4] + BATCH_TIMESTAMPS[5:]
                if key == "customers_delta"
                else BATCH_TIMESTAMPS
            )
            for row_id, row in zip(
                self.random.sample(range(-50, 900), len(rows)), rows
            ):
                row.update(row_id=row_id, loaded_at=self.pick(load_times))
        lines[-1].update(quantity=-1, loaded_at=BATCH_TIMESTAMPS[1])
        lines[-2].update(unit_price=Decimal(-2), loaded_at=BATCH_TIMESTAMPS[4])
        return tables

    def csv_files(self, entity, rows: list[dict]) -> list[tuple[str, bytes]]:
        """Serialize rows as CSV files in mixed formats, adding malformed records and invalid files."""
        header_styles = [
            str,
            lambda n: n.replace("_", " ").title(),
            lambda n: n.upper() + " (x)",
        ]
        null_markers, files = ["", "NULL", "n/a", "<NA>"], []
        for chunk in (rows[0::3], rows[1::3], rows[2::3]):
            columns = self.random.sample(list(entity.columns), len(entity.columns))
            buffer = io.StringIO()
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(
                buffer, lineterminator=self.pick(["\n", "\r\n"]), quoting=quoting
            )
            writer.writerow(map(self.pick(header_styles), columns))
            for row in chunk:
                fields = [
                    self.pick(null_markers) if row.get(c) is None else row[c]
                    for c in columns
                ]
                fields = [
                    int(field) if isinstance(field, bool) else field for field in fields
                ]
                malformed_rows = [fields[1:], [*fields, ""], ["1e3", *fields[1:]], []]
                writer.writerows(
                    [fields, self.pick(malformed_rows)][: self.pick([1] * 11 + [2])]
                )
            latin1_content = buffer.getvalue().encode("latin-1", "replace")
            utf8_contents = [
                buffer.getvalue().encode(codec) for codec in ("utf-8", "utf-8-sig")
            ]
            files.append(self.pick([*utf8_contents, *utf8_contents, latin1_content]))
        first_column = next(iter(entity.columns)).encode()
        files += [
            b"",
            first_column + b"\n\n",
            first_column + b",colour\n1,red",
            first_column + b"," + first_column + b"\n1,1",
        ]
        return [(entity.file_name, content) for content in files]

    def landing_files(self, tables: dict[str, list[dict]]) -> list[dict]:
        def get_last_per_key_plus_first_rows(table_name: str, key: str) -> list[dict]:
            return [
                *{row[key]: row for row in tables[table_name]}.values(),
                *tables[table_name][:3],
            ]

        rows_by_entity = {
            **tables,
            "customers_delta": get_last_per_key_plus_first_rows(
                "customers_delta", "customer_id"
            ),
            "order_headers_delta": get_last_per_key_plus_first_rows(
                "order_headers_delta", "order_id"
            ),
            "category": [
                {"category_id": n, "category_name": f"Tea {n % 2}"} for n in (1, 2, 3)
            ],
            "shipper": [{"shipper_id": n, "company_name": "Fast"} for n in (1, 2)],
            "territory": [
                {"territory_id": "01", "territory_description": "x", "region_id": 1}
            ],
            "employee_territories": [{"employee_id": 1, "territory_id": "01"}] * 2,
        }
        entities = [
            e
            for e in (*FIRST_BATCH_ENTITIES.values(), *DELTA_BATCH_ENTITIES.values())
            if e.name in rows_by_entity
        ]
        files = [
            file
            for entity in entities
            for file in self.csv_files(entity, rows_by_entity[entity.name])
        ]
        return make_landing_rows(
            [*files, ("notes.txt", "no data"), ("other.csv", 'a\n1\n"1"\n""')]
        )


def _inject_extreme_values(tables: dict[str, list[dict]], rng: random.Random) -> None:
    """Replace selected values in place with boundary values, consistently across all rows."""
    replacements = {
        "order_id": {7: 2**63 - 1, 110: -(2**63)},
        "unit_price": {Decimal(900): Decimal("9999999999.99")},
        "quantity": {1001: 2**31 - 1},
        "discount": {Decimal("1.5"): Decimal("-9.9999")},
        "order_date": {DAYS[1]: date(1, 1, 1), DAYS[-1]: date(9999, 12, 31)},
        "birth_date": {datetime(1948, 12, 8): datetime(1, 1, 2)},
        "loaded_at": {BATCH_TIMESTAMPS[0]: datetime(2023, 12, 25)},
        **dict.fromkeys(
            ("country", "ship_country"), {"%": "".join(rng.choices("xy", k=9000))}
        ),
    }
    for row in (row for rows in tables.values() for row in rows):
        for column in replacements.keys() & row.keys():
            row[column] = replacements[column].get(row[column], row[column])


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables with edge-case rows. An even seed also injects extreme values."""
    generator = _DatasetGenerator(seed)
    tables = generator.first_batch()
    tables.update(generator.deltas(tables["customers"]))
    if seed % 2 == 0:
        _inject_extreme_values(tables, generator.random)
    tables["landing_files"] = generator.landing_files(tables)
    return tables
