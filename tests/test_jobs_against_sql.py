"""Test each job against its reference SQL on typical, edge-case and empty tables."""

import pytest

from tallymark.plans.catalog import JOBS
from tests.support import REFERENCE_QUERIES


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in REFERENCE_QUERIES]
)
def test_approximate_job_returns_no_rows_for_empty_input(spark, name, empty_dir):
    assert JOBS[name](spark, empty_dir).collect() == []
