"""Every query with reference SQL returns the same rows as DuckDB does."""

import os

import pytest

from compare import diff, duck
from queries import with_sql

CASES = sorted(with_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"{folder} not present")
    fn, sql = with_sql()[name]
    problem = diff(fn(spark, d), duck(d), sql)
    assert problem is None, problem
