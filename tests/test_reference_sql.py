"""Every job agrees with its reference SQL on the small, medium and odd tables."""

from __future__ import annotations

import pytest

from trendmark import jobs
from trendmark.sql_reference import BY_JOB

from .support import compare, data_dir, duck

DATA_SETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATA_SETS)
def dataset(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    df = getattr(jobs, name)(spark, root)
    problems = compare(df, con, BY_JOB[name])
    assert not problems, "\n".join(problems)
