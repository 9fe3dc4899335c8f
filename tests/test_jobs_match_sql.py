"""Check that every job with an exact result matches its reference SQL."""

from __future__ import annotations

import pytest

from crewledger.jobs import JOBS, SQL_FILES
from tests.support import assert_matches_sql, data_folder

# A streaming job's final output must match the equivalent batch query over all of its input.
STREAM_SQL_NAMES = {
    "stream_daily_change_volume": "daily_change_volume",
    "stream_latest_salary": "latest_salary",
    "stream_pay_change_alerts": "pay_change_alerts",
    "stream_salary_by_department": "department_salary_statistics",
    "stream_salary_change_upsert": "winning_salary_changes",
    "stream_statement_ingest": "statement_line_counts",
}
SQL_NAME_BY_JOB = {name: name for name in JOBS if name in SQL_FILES} | STREAM_SQL_NAMES


@pytest.mark.parametrize("job", SQL_NAME_BY_JOB)
def test_matches_sql_on_sample_tables(spark, job):
    folder = data_folder("sf0.001")
    assert_matches_sql(JOBS[job](spark, folder), folder, SQL_NAME_BY_JOB[job])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("job", SQL_NAME_BY_JOB)
def test_matches_sql_on_edge_case_tables_without_broadcasts(spark, awkward, job):
    assert_matches_sql(JOBS[job](spark, awkward), awkward, SQL_NAME_BY_JOB[job])


@pytest.mark.parametrize("job", SQL_NAME_BY_JOB)
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(JOBS[job](spark, empty), empty, SQL_NAME_BY_JOB[job])
