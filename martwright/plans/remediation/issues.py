"""Known data quality issues and their repair functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.operators import checks
from martwright.operators.checks import Check, Grade
from martwright.plans.remediation import regions, shipping, values
from martwright.sources.tables import Tables

CATEGORIES = ("history", "region", "shipping", "geography", "contact", "country")

# A repair function takes the current tables and the fully repaired versions of other tables.
# A function shared by several issues on the same table runs only once.
RepairFunction = Callable[[Tables, Tables], DataFrame]


@dataclass(frozen=True)
class Issue:
    """A data quality issue affecting the values of ``entity.column`` that match ``condition``.

    The issue's check reports ``grade`` if any of them remain unrepaired.
    """

    category: str | None
    name: str
    entity: str
    column: str
    condition: str
    repair: RepairFunction | None
    grade: Grade = checks.INFO
    logged_as: str = "string"


def _make_missing_region_issue(
    category: str, entity: str, repair: RepairFunction | None = None
) -> Issue:
    repair = repair or (lambda tables, _: regions.map_regions(tables, entity))
    condition = "coalesce(region, '') = ''"
    return Issue(
        category, "missing_regions", entity, "region", condition, repair, checks.WARNING
    )


def _make_missing_contact_issue(
    entity: str, column: str, repair: RepairFunction
) -> Issue:
    condition = f"coalesce({column}, '') = ''"
    return Issue("contact", f"missing_{column}", entity, column, condition, repair)


def _make_null_issue(
    category: str | None,
    entity: str,
    column: str,
    repair: RepairFunction | None,
    **kwargs,
) -> Issue:
    return Issue(
        category,
        f"null_{column}",
        entity,
        column,
        f"{column} IS NULL",
        repair,
        **kwargs,
    )


def _fill_shipping(tables: Tables, repaired: Tables) -> DataFrame:
    headers_df = tables["order_headers_delta"]
    return shipping.fill_from_delta_customers(headers_df, repaired["customers_delta"])


def _repair_history(tables: Tables, repaired: Tables) -> DataFrame:
    versions_df = values.repair_validity_intervals(tables["dim_customer"])
    return regions.patch_regions(versions_df, repaired["customers_delta"])


def _inherit_regions(tables: Tables, repaired: Tables) -> DataFrame:
    return shipping.inherit_regions(tables["order_headers"], repaired["customers"])


# Keep issues in dependency order: each must follow the issues whose repaired tables it reads.
BATCH_ISSUES = (
    _make_missing_region_issue("region", "customers_delta"),
    _make_null_issue("shipping", "order_headers_delta", "ship_region", _fill_shipping),
    _make_null_issue(
        "shipping", "order_headers_delta", "ship_postal_code", _fill_shipping
    ),
)
INVERTED_INTERVALS_ISSUE = Issue(
    "history",
    "inverted_intervals",
    "dim_customer",
    "valid_to",
    "valid_from > valid_to",
    _repair_history,
    checks.FAIL,
)
DELTA_ISSUES = (*BATCH_ISSUES, INVERTED_INTERVALS_ISSUE)
FIRST_BATCH_ISSUES = (
    _make_missing_region_issue(
        "geography", "customers", lambda tables, _: regions.infer_regions(tables)
    ),
    _make_missing_region_issue("geography", "suppliers"),
    _make_missing_region_issue("geography", "employees"),
    _make_null_issue("geography", "order_headers", "ship_region", _inherit_regions),
    _make_missing_contact_issue(
        "customers",
        "fax",
        lambda tables, _: values.fill_faxes(tables["customers"], "customers"),
    ),
    _make_missing_contact_issue(
        "suppliers",
        "fax",
        lambda tables, _: values.fill_faxes(tables["suppliers"], "suppliers"),
    ),
    _make_missing_contact_issue(
        "suppliers",
        "home_page",
        lambda tables, _: values.fill_home_pages(tables["suppliers"]),
    ),
    _make_null_issue(
        "country",
        "country_stats",
        "minimum_wage",
        lambda tables, _: values.impute_wages(tables["country_stats"]),
        logged_as="decimal(38,2)",
    ),
)
ISSUES = (*FIRST_BATCH_ISSUES, *DELTA_ISSUES)

# Pending shipments are counted for reporting only. They are valid data and need no repair.
PENDING_SHIPMENTS_ISSUE = _make_null_issue(
    None, "order_headers_delta", "shipped_date", None
)


def group_issues_by_entity(issues: Iterable[Issue]) -> dict[str, list[Issue]]:
    """Group issues by entity, preserving their order."""
    grouped: dict[str, list[Issue]] = {}
    for issue in issues:
        grouped.setdefault(issue.entity, []).append(issue)
    return grouped


def evaluate_issues(tables: Tables, issues: Iterable[Issue]) -> DataFrame:
    """Return graded check results with each issue's violation count, without modifying data."""
    suite = {
        entity: [
            Check(i.name, i.column, i.condition, checks.grade_on_any_violation(i.grade))
            for i in entity_issues
        ]
        for entity, entity_issues in group_issues_by_entity(issues).items()
    }
    return checks.run_suite(tables, suite)
