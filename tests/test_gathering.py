"""Check that jobs over full histories keep partition sizes bounded as the input grows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from crewledger.jobs import JOBS
from crewledger.operators.joins import split_skewed_keys
from crewledger.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    write_extracts,
)


@pytest.fixture
def small_tasks(spark, as_if_huge):
    with temporary_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "2", "spark.crewledger.taskRows": "200"}
    ):
        yield


def payroll(num_employees):
    """Build synthetic salaries: four years per employee, plus a skewed key with overlapping and duplicate rows."""
    yearly_rows = [
        (emp_no, 100, f"{year}-01-01", f"{year + 1}-01-01")
        for emp_no in range(num_employees)
        for year in range(2000, 2004)
    ]
    skewed_rows = [
        (-1, i % 7, f"2000-01-{1 + i % 10:02}", f"2000-02-{1 + i % 5:02}")
        for i in range(60)
    ]
    return {"salaries": yearly_rows + skewed_rows}


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.usefixtures("as_if_huge")
def test_split_separates_all_rows_of_skewed_keys_including_null(spark):
    regular_rows = [(key, 0) for key in range(1, 9)]
    skewed_rows = [(key, value % 3) for key in (0, None) for value in range(30)]
    regular_df, skewed_df = split_skewed_keys(
        create_df(spark, regular_rows + skewed_rows, "key int, value int"), "key"
    )
    assert_same_rows(regular_df, regular_rows)
    assert_same_rows(skewed_df, skewed_rows)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("people", [200, 600])
def test_date_maxima_partition_size_is_bounded_as_input_grows(spark, tmp_path, people):
    folder = write_extracts(tmp_path, payroll(people))
    result_df = JOBS["salary_date_maxima"](spark, folder)
    assert_matches_sql(result_df, folder, "salary_date_maxima")
    assert max_partition_size(result_df) <= 75


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("people", [200, 600])
def test_coverage_gaps_partition_size_is_bounded_as_input_grows(
    spark, tmp_path, people
):
    assignments = [
        (emp_no, "d001", "2000-01-01", "2005-01-01") for emp_no in range(-1, people)
    ]
    folder = write_extracts(tmp_path, {**payroll(people), "dept_emp": assignments})
    result_df = JOBS["payroll_coverage_gaps"](spark, folder)
    assert_matches_sql(result_df, folder, "payroll_coverage_gaps")
    assert max_partition_size(result_df) <= 75
