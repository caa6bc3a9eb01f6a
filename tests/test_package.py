"""Package hygiene: self-contained library, documented jobs, SQL statements only for known jobs."""

import pathlib

from feedwright.catalog import JOBS, result_sql, result_sql_names

ROOT = pathlib.Path(__file__).resolve().parents[1] / "feedwright"


def test_every_job_is_documented():
    for name, fn in JOBS.items():
        assert fn.__doc__ and fn.__doc__.strip(), name


def test_sql_statements_name_known_jobs_and_select_rows():
    for name in result_sql_names():
        assert name in JOBS, name
        sql = result_sql(name)
        assert sql.lstrip().startswith("--") and "SELECT" in sql.upper(), name
