"""Schemas and keys of the sales model's source entities."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY_TYPE = "decimal(12,2)"
FRACTION_TYPE = "decimal(5,4)"


@dataclass(frozen=True)
class Entity:
    """A source entity's schema, key, CSV file name and parsing options."""

    name: str
    file_name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()  # Non-nullable columns in addition to the key
    number_symbols: str = ""  # Characters stripped from numbers before casting
    accepts_latin1: bool = True
    keeps_copies: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


LOCATION_COLUMNS = ("address", "city", "region", "postal_code", "country")
SHIP_TO_COLUMNS = tuple(f"ship_{name}" for name in LOCATION_COLUMNS)

ORDER_DETAILS = Entity(
    "order_details",
    "order_details.csv",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "unit_price": MONEY_TYPE,
        "quantity": "int",
        "discount": FRACTION_TYPE,
    },
    key=("order_id", "product_id"),
    required=("unit_price", "quantity", "discount"),
)
ORDER_HEADERS = Entity(
    "order_headers",
    "orders.csv",
    {
        "order_id": "bigint",
        "customer_id": "string",
        "employee_id": "bigint",
        "order_date": "date",
        "required_date": "date",
        "shipped_date": "date",
        "ship_via": "bigint",
        "freight": MONEY_TYPE,
        **_text("ship_name", *SHIP_TO_COLUMNS),
    },
    key=("order_id",),
)
CUSTOMERS = Entity(
    "customers",
    "customers.csv",
    _text(
        "customer_id",
        "company_name",
        "contact_name",
        "contact_title",
        *LOCATION_COLUMNS,
        "phone",
        "fax",
    ),
    key=("customer_id",),
    required=("company_name",),
)
PRODUCTS = Entity(
    "products",
    "products.csv",
    {
        "product_id": "bigint",
        "product_name": "string",
        "supplier_id": "bigint",
        "category_id": "bigint",
        "quantity_per_unit": "string",
        "unit_price": MONEY_TYPE,
        "units_in_stock": "int",
        "units_on_order": "int",
        "reorder_level": "int",
        "discontinued": "boolean",
    },
    key=("product_id",),
    required=("product_name",),
)
SUPPLIERS = Entity(
    "suppliers",
    "suppliers.csv",
    {
        "supplier_id": "bigint",
        **_text("company_name", "contact_name", "contact_title", *LOCATION_COLUMNS),
        **_text("phone", "fax", "home_page"),
    },
    key=("supplier_id",),
    required=("company_name",),
)
EMPLOYEES = Entity(
    "employees",
    "employees.csv",
    {
        "employee_id": "bigint",
        **_text("last_name", "first_name", "title", "title_of_courtesy"),
        "birth_date": "timestamp_ntz",
        "hire_date": "timestamp_ntz",
        **_text(*LOCATION_COLUMNS, "home_phone", "extension"),
        "photo": "binary",
        "notes": "string",
        "reports_to": "bigint",
        "photo_path": "string",
    },
    key=("employee_id",),
    required=("last_name", "first_name"),
)
COUNTRY_STATS = Entity(
    "country_stats",
    "world-data.csv",
    {
        "country": "string",
        "density": "double",
        "abbreviation": "string",
        **_double_columns("agricultural_land", "land_area"),
        "armed_forces_size": "bigint",
        "birth_rate": "double",
        "calling_code": "int",
        "capital_major_city": "string",
        **_double_columns("co2_emissions", "cpi", "cpi_change"),
        "currency_code": "string",
        **_double_columns("fertility_rate", "forested_area", "gasoline_price", "gdp"),
        **_double_columns(
            "gross_primary_education_enrollment", "gross_tertiary_education_enrollment"
        ),
        "infant_mortality": "double",
        "largest_city": "string",
        **_double_columns(
            "life_expectancy", "maternal_mortality_ratio", "minimum_wage"
        ),
        "official_language": "string",
        **_double_columns(
            "out_of_pocket_health_expenditure", "physicians_per_thousand"
        ),
        "population": "bigint",
        **_double_columns(
            "population_labor_force_participation", "tax_revenue", "total_tax_rate"
        ),
        "unemployment_rate": "double",
        "urban_population": "bigint",
        **_double_columns("latitude", "longitude"),
    },
    number_symbols="$%, ",
)
CATEGORY = Entity(
    "category",
    "categories.csv",
    {"category_id": "bigint", **_text("category_name", "description", "picture")},
    key=("category_id",),
    required=("category_name",),
)
SHIPPER = Entity(
    "shipper",
    "shippers.csv",
    {"shipper_id": "bigint", **_text("company_name", "phone")},
    key=("shipper_id",),
    required=("company_name",),
)
SALES_REGION = Entity(
    "sales_region",
    "regions.csv",
    {"region_id": "bigint", "region_description": "string"},
    key=("region_id",),
    required=("region_description",),
)
TERRITORY = Entity(
    "territory",
    "territories.csv",
    {**_text("territory_id", "territory_description"), "region_id": "bigint"},
    key=("territory_id",),
    required=("territory_description", "region_id"),
)
EMPLOYEE_TERRITORIES = Entity(
    "employee_territories",
    "employee_territories.csv",
    {"employee_id": "bigint", "territory_id": "string"},
    key=("employee_id", "territory_id"),
)


def _delta(entity: Entity, **overrides) -> Entity:
    return replace(
        entity,
        name=f"{entity.name}_delta",
        file_name=entity.file_name.replace(".csv", " - delta.csv"),
        required=(),
        accepts_latin1=False,
        **overrides,
    )


def _index_by_name(*entities: Entity) -> dict[str, Entity]:
    return {entity.name: entity for entity in entities}


# In dependency order: parent entities come before their children.
FIRST_BATCH_ENTITIES = _index_by_name(
    CATEGORY,
    SHIPPER,
    SALES_REGION,
    SUPPLIERS,
    CUSTOMERS,
    EMPLOYEES,
    COUNTRY_STATS,
    TERRITORY,
    PRODUCTS,
    ORDER_HEADERS,
    EMPLOYEE_TERRITORIES,
    ORDER_DETAILS,
)
DELTA_BATCH_ENTITIES = _index_by_name(
    _delta(CUSTOMERS),
    _delta(ORDER_HEADERS),
    _delta(ORDER_DETAILS, key=(), keeps_copies=True),
)

# Maps lower-case headers without word separators to their column names.
HEADER_OVERRIDES = {
    "companyname": "company_name",
    "territorydescription": "territory_description",
    "regiondescription": "region_description",
}

# Schemas of the Parquet tables in a source folder.
SOURCE_SCHEMAS = {
    **{
        entity.name: entity.ddl
        for entity in (
            ORDER_DETAILS,
            ORDER_HEADERS,
            CUSTOMERS,
            PRODUCTS,
            SUPPLIERS,
            COUNTRY_STATS,
        )
    },
    "employees": f"{EMPLOYEES.ddl}, territory_ids array<string>",
    "code_lists": "id bigint, list_name string, name string, detail string, parent_id bigint",
    **{
        name: f"row_id bigint, loaded_at timestamp_ntz, {entity.ddl}"
        for name, entity in DELTA_BATCH_ENTITIES.items()
    },
    "landing_files": (
        "file_id bigint, sender string, file_name string, received_at timestamp_ntz, content binary"
    ),
}
