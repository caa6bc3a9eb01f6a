"""Every job with a SQL statement of its result returns exactly those rows and columns."""

import pytest

from conftest import data_dir
from feedwright.catalog import JOBS, result_sql_names, result_sql
from helpers import assert_same_rows, duckdb_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", result_sql_names())
def test_matches_result_sql(spark, name, folder):
    source = data_dir(folder)
    df = JOBS[name](spark, source)
    names, expected = duckdb_rows(result_sql(name), source)
    assert df.columns == names
    assert_same_rows(rows_of_spark(df), expected)
