"""Test that jobs match their reference SQL, and that jobs without one handle empty input."""

import pytest

from bazaargraph.plans import JOBS
from tests.support import assert_matches_sql, get_reference_sql

WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
WITHOUT_SQL = [name for name in JOBS if not get_reference_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_reference_sql(name))


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_job_returns_fixed_row_count_on_empty_input(spark, empty_dir, name):
    expected_counts = {
        "marketplace_end_to_end": 1,
        "approx_live_metrics": 1,
        "activity_forecast": 216,
    }
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_counts.get(name, 0)
