"""Every job with a DuckDB statement returns exactly what the statement returns.

The statements restate the warehouse from raw tables in plain SQL and are
run over the odd-rows copy of the tables (NULLs, repeats, repeated keys).
"""

import pytest

from compare import compare, duck_over
from jewelbox import oracles
from jewelbox.plans import jobs


@pytest.fixture(scope="module")
def duck(odd_dir):
    return duck_over(odd_dir)


@pytest.mark.parametrize("name", oracles.names())
def test_job_matches_sql(spark, odd_dir, duck, name):
    df = getattr(jobs, name)(spark, odd_dir)
    problems = compare(df, duck, oracles.sql(name))
    assert not problems, "\n".join(problems)
