"""Jobs with exact results match their SQL definitions, including on edge cases, and all jobs handle empty input."""

import pytest

from cardlens.definitions import load_sql_definitions
from cardlens.jobs import discover_jobs
from tests.support import assert_matches_sql

JOBS = discover_jobs()
DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_job_matches_sql_definition(spark, small_data, scalable_plans, name):
    assert_matches_sql(JOBS[name](spark, small_data), DEFINITIONS[name], small_data)


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_job_matches_sql_definition_on_edge_cases_with_skewed_keys(
    spark, awkward_data, as_if_large, name
):
    assert_matches_sql(JOBS[name](spark, awkward_data), DEFINITIONS[name], awkward_data)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_datasets(spark, empty_data, name):
    expected_row_counts = {
        "build_graph_store": 5,
        "profile_columns": 28,
        "user_segments": 1,
        "approx_active_clients": 1,
    }
    assert len(JOBS[name](spark, empty_data).collect()) == expected_row_counts.get(
        name, 0
    )
