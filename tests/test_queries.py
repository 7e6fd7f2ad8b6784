"""Tests that compare each catalog query with its reference SQL, where one exists."""

import pytest

from forecourt.catalog import QUERIES
from tests.support import assert_matches_sql, expected_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]
SORTED_REPORTS = {
    f"{design}_{report}"
    for design in ("snowflake", "bridge")
    for report in ("brand_year_price", "monthly_price", "customer_cars", "end_to_end")
}
UNSCALABLE_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def run_and_check_query(spark, name, folder):
    result_df = QUERIES[name](spark, str(folder))
    assert_matches_sql(
        result_df, expected_sql(QUERIES[name]), folder, name in SORTED_REPORTS
    )
    return result_df


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_generated_data(spark, data_root, name):
    run_and_check_query(spark, name, data_root / "sf0.001")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_scalable_plan(
    spark, awkward_folder, as_if_skewed, capsys, name
):
    plan = get_physical_plan(run_and_check_query(spark, name, awkward_folder), capsys)
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]
