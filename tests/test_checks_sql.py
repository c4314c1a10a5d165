"""Each job that has DuckDB SQL beside it returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from kontor.catalog import JOBS, check_sql
from tests.compare import assert_same_rows, duck

WITH_SQL = sorted(n for n in JOBS if check_sql(n) is not None)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    con = duck(sf001)
    res = con.execute(check_sql(name))
    cols = [d[0] for d in res.description]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), res.fetchall(), cols)
