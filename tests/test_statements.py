"""Check that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.plans.quality.delta_suite import delta_quality_suite
from martwright.plans.star.facts import fact_sales
from martwright.registry import discover_queries
from martwright.statements import load_statement, find_statement_for_query
from tests.support.compare import assert_matches_sql
from tests.support.shapes import EXPECTED_COLUMNS, run_query_and_check_columns

QUERIES_WITH_STATEMENTS = {
    name: query
    for name, query in discover_queries().items()
    if find_statement_for_query(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield a future per selected comparison, run concurrently since each leaves most cores idle."""

    def compare(query):
        assert_matches_sql(
            run_query_and_check_columns(query, spark, data_dir),
            data_dir,
            find_statement_for_query(query),
        )

    items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(compare, QUERIES_WITH_STATEMENTS[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_facts_match_sql_and_have_unique_positive_keys(spark, data_dir):
    facts_df = run_query_and_check_columns(fact_sales, spark, data_dir)
    assert_matches_sql(
        facts_df, data_dir, load_statement("keyed_sales"), ignore=["sale_key"]
    )
    keys = [key for (key,) in facts_df.select("sale_key").collect()]
    assert len({key for key in keys if key > 0}) == len(keys)


def test_delta_results_match_sql_and_have_one_run_per_batch(spark, data_dir):
    results_df = run_query_and_check_columns(delta_quality_suite, spark, data_dir)
    assert_matches_sql(
        results_df, data_dir, load_statement("delta_check_results"), ignore=["run_id"]
    )
    runs = results_df.select("run_id", "loaded_at").distinct().collect()
    assert (
        len(runs)
        == len({run.run_id for run in runs})
        == len({run.loaded_at for run in runs})
    )


def test_every_query_has_expected_columns_defined():
    assert set(EXPECTED_COLUMNS) == set(discover_queries())
