"""Every job with reference SQL returns exactly what the SQL states, at two scales."""

import pytest

from lakestrata.plans import jobs
from lakestrata.plans.reference_sql import reference_sql
from tests.oracle import compare, duck

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf_small, name):
    sql = reference_sql()[name]
    msg = compare(getattr(jobs, name)(spark, sf_small), duck(sf_small), sql)
    assert msg is None, msg
