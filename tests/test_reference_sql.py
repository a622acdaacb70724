"""Each job with reference SQL returns what the SQL states, on the regular and the odd tables."""

import os

import pytest

from shortfall.plans.catalog import JOBS, reference_sql_all
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_query

CASES = sorted(n for n in reference_sql_all() if n in JOBS)
SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    expected = duckdb_query(root, reference_sql_all()[name])
    assert_same(JOBS[name](spark, root), expected)
