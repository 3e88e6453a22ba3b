"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from ordergrid.plans import jobs, reference_sql
from tests.frames import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    cols, rows = duckdb_rows(data_dir, reference_sql.load(name))
    assert_same_rows(getattr(jobs, name)(spark, data_dir), cols, rows)
