"""Data quality rules for the sales model."""

from __future__ import annotations

from martwright.operators import checks
from martwright.operators.checks import (
    CRITICAL_FAIL,
    WARNING,
    Bounds,
    Check,
    grade_on_any_violation,
)
from martwright.sources.schemas import FIRST_BATCH_ENTITIES

BUSINESS_KEYS = {
    "customers": ["customer_id"],
    "order_headers": ["order_id"],
    "order_details": ["order_id", "product_id"],
    "products": ["product_id"],
    "suppliers": ["supplier_id"],
    "employees": ["employee_id"],
    "customers_delta": ["customer_id"],
    "order_headers_delta": ["order_id"],
    "order_details_delta": ["order_id", "product_id"],
}

SHIPPING_FIELDS = ["shipped_date", "ship_region", "ship_postal_code"]

# Fields that must be populated for a row to count as complete.
CRITICAL_FIELDS = {
    "customers": ["customer_id", "company_name"],
    "order_headers": ["order_id", "customer_id", "order_date"],
    "order_details": ["order_id", "product_id", "unit_price", "quantity"],
    "products": ["product_id", "product_name"],
    "employees": ["employee_id", "first_name", "last_name"],
    "customers_delta": ["customer_id", "company_name", "country", "region"],
    "order_headers_delta": ["order_id", "customer_id", "order_date", *SHIPPING_FIELDS],
    "order_details_delta": ["order_id", "product_id", "unit_price", "quantity"],
}
COMPLETENESS_RULES = {
    name: [checks.completeness(fields)] for name, fields in CRITICAL_FIELDS.items()
}

_LINE_RULES = [
    Check("negative_price", "unit_price", "unit_price < 0"),
    Check(
        "zero_quantity", "quantity", "quantity <= 0", grade_on_any_violation(WARNING)
    ),
]
_ORDER_RULES = [
    Check(
        "null_order_date",
        "order_date",
        "order_date IS NULL",
        grade_on_any_violation(CRITICAL_FAIL),
    )
]
ROW_RULES = {
    "order_details": _LINE_RULES,
    "order_details_delta": _LINE_RULES,
    "products": [
        Check(
            "null_price",
            "unit_price",
            "unit_price IS NULL",
            grade_on_any_violation(WARNING),
        )
    ],
    "order_headers": _ORDER_RULES,
    "order_headers_delta": _ORDER_RULES,
}

NEGATIVE_LINE_CONDITION = "unit_price < 0 OR quantity < 0"
LINE_BOUNDS = [
    Bounds("unit_price", 0),
    Bounds("quantity", 1, 1000),
    Bounds("discount", 0, 1),
]

SHIP_DATE_CHECK = checks.satisfies("ship_dates", "shipped_date >= order_date")
_ORDER_DATE_CHECKS = [
    SHIP_DATE_CHECK,
    checks.satisfies("required_dates", "required_date >= order_date"),
]
CROSS_FIELD_RULES = {
    "order_headers": _ORDER_DATE_CHECKS,
    "order_headers_delta": _ORDER_DATE_CHECKS,
    "employees": [checks.satisfies("hire_dates", "hire_date > birth_date")],
}

_CUSTOMER_ID_CHECK = checks.matches_format("customer_id", "customer_id")
_POSTAL_CODE_CHECK = checks.matches_format("postal_code", "postal_code")
_PHONE_CHECK = checks.matches_format("phone", "phone")
FORMAT_RULES = {
    "customers": [_CUSTOMER_ID_CHECK, _POSTAL_CODE_CHECK, _PHONE_CHECK],
    "customers_delta": [_CUSTOMER_ID_CHECK, _POSTAL_CODE_CHECK],
    "order_headers": [
        _CUSTOMER_ID_CHECK,
        checks.matches_format("ship_postal_code", "postal_code"),
    ],
    "suppliers": [_PHONE_CHECK],
    "country_stats": [checks.matches_format("currency_code", "currency_code")],
}

CONTACT_TITLES = (
    "Buyer",
    "Head of Purchasing",
    "Proprietor",
    "Store Lead",
    "Bookkeeper",
    "Stock Planner",
)
COURTESY_TITLES = ("Mr.", "Ms.", "Mrs.", "Dr.", "Mx.")

MISSING_RATE_RULES = {
    "customers_delta": [checks.missing_rate("region")],
    "order_headers_delta": [checks.missing_rate(field) for field in SHIPPING_FIELDS],
}

# Row-level checks applied to the first batch during staging.
FIRST_BATCH_SUITE = {
    name: [
        *map(checks.null_rate, entity.columns),
        *ROW_RULES.get(name, ()),
        *COMPLETENESS_RULES.get(name, ()),
        *FORMAT_RULES.get(name, ()),
        *CROSS_FIELD_RULES.get(name, ()),
    ]
    for name, entity in FIRST_BATCH_ENTITIES.items()
}

# Row-level checks applied to every delta batch.
DELTA_SUITE = {
    name: [checks.min_rows(), *COMPLETENESS_RULES[name], *entity_checks]
    for name, entity_checks in {
        "customers_delta": MISSING_RATE_RULES["customers_delta"],
        "order_headers_delta": [
            *MISSING_RATE_RULES["order_headers_delta"],
            SHIP_DATE_CHECK,
        ],
        "order_details_delta": [checks.in_range(bounds) for bounds in LINE_BOUNDS],
    }.items()
}

NOT_NULL_RULES = {
    "customers": [checks.not_null("customer_id")],
    "products": [checks.not_null("product_name")],
    "order_headers": [checks.not_null("order_date")],
    "order_details": [checks.not_null("unit_price"), checks.not_null("quantity")],
}
