"""Management hierarchy and team sales rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.hierarchy import resolve_chains, subtree_sums
from martwright.plans.sales import sales_lines
from martwright.sources.tables import read_source_tables


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager, depth and direct report count.

    The ``state`` column flags broken manager references and cycles.
    """
    employees_df = read_source_tables(spark, data_dir)["employees"]
    nodes_df = employees_df.selectExpr("employee_id AS id", "reports_to AS parent")
    report_counts_df = (
        nodes_df.filter("parent != id").groupBy(F.col("parent").alias("id")).count()
    )
    return (
        resolve_chains(nodes_df)
        .join(report_counts_df, "id", "left")
        .selectExpr(
            "id AS employee_id",
            "state",
            "top_id",
            "depth",
            "coalesce(count, 0) AS direct_reports",
        )
    )


def team_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's own sales, plus team size and sales including indirect reports."""
    tables = read_source_tables(spark, data_dir)
    sales_by_employee = sales_lines(tables, "employee_id").groupBy("employee_id")
    nodes_df = (
        tables["employees"]
        .join(
            sales_by_employee.agg(F.sum("amount").alias("amount")),
            "employee_id",
            "left",
        )
        .selectExpr(
            "employee_id AS id",
            "reports_to AS parent",
            "coalesce(amount, 0) AS sales",
            "1L AS size",
        )
    )
    return subtree_sums(nodes_df, ["sales", "size"]).selectExpr(
        "id AS employee_id",
        "double(sales) AS own_sales",
        "subtree_size AS team_size",
        "double(subtree_sales) AS team_sales",
    )
