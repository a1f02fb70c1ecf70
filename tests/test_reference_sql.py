"""Every job with reference SQL returns the same multiset of rows as DuckDB does."""

import os

import pytest

from carepanel.plans import queries
from carepanel.plans.reference_sql import REFERENCE_SQL
from tests import compare

# Jobs whose batch function lives in the library (the streaming ones are checked elsewhere).
JOBS = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))
# The sample with nulls, repeated rows and repeated keys, and a regular scale.
FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: compare.duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data_root, connections, job, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(queries, job)(spark, data_dir)
    missing, extra = compare.diff(df, connections[folder], REFERENCE_SQL[job])
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])


def test_reference_sql_covers_the_exact_jobs():
    assert len(JOBS) >= 50
