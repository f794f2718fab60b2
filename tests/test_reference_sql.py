"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from stagehand import jobs
from stagehand.reference_sql import all_reference_sql
from tests.compare import duck, rows_of_duck, rows_of_spark, same_multiset
from tests.conftest import data_root

SQL = all_reference_sql()
FOLDERS = [p for p in ("sf0.01", "odd") if (data_root() / p).exists()]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = str(data_root() / folder)
    got = getattr(jobs, name)(spark, path)
    want_rows = rows_of_duck(duck(path), SQL[name])
    got_rows = rows_of_spark(got)
    assert len(got_rows) == len(want_rows)
    assert same_multiset(got_rows, want_rows)
