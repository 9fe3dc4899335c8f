"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from crewledger.jobs import JOBS
from crewledger.sources.scratch import stage
from tests.support import data_folder


@pytest.fixture
def plan_of(spark, capsys):
    def get_executed_plan(job):
        result = JOBS[job](spark, data_folder("sf0.001"))
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def find_parquet_scans(plan, column):
    return re.findall(rf"FileScan parquet \[[^\]]*\b{column}#.*", plan)


@pytest.mark.parametrize(
    "job",
    [
        "active_vs_leaver_pay",
        "gender_pay_gap_by_department",
        "hire_cohort_stats",
        "pay_bands_by_title",
        "pay_inequality_by_department",
        "salary_by_department",
        "salary_cube",
        "salary_history_stats_by_year",
        "salary_middle_rows",
        "salary_stats_by_gender",
    ],
)
def test_exact_statistics_scan_and_count_rows_once(plan_of, job):
    plan = plan_of(job)
    assert len(find_parquet_scans(plan, "salary")) == 1
    assert len(re.findall(r"functions=\[partial_sum\((1|count#\d+L)\)\]", plan)) == 1
    assert not re.search(
        "percentile|median\\(|Python|CartesianProduct|NestedLoop", plan
    )


def test_each_history_table_is_reduced_before_a_single_shuffle(plan_of):
    plan = plan_of("salary_by_department")
    assert plan.count("Exchange hashpartitioning(emp_no") == 3
    assert re.search(r"WindowGroupLimit \[emp_no.*Partial", plan)
    assert re.search(r"HashAggregate\(keys=\[emp_no.*partial_max\(from_date", plan)


def test_history_tables_are_filtered_to_managers_by_broadcast_semi_join(plan_of):
    assert (
        len(
            re.findall(
                r"BroadcastHashJoin \[emp_no.*LeftSemi", plan_of("manager_salaries")
            )
        )
        == 3
    )


def test_snapshot_date_filter_is_pushed_down_to_scan(plan_of):
    (scan,) = find_parquet_scans(plan_of("snapshot_as_of"), "salary")
    assert "LessThanOrEqual(from_date,2020-01-01)" in scan


@pytest.mark.parametrize("job", ["statement_parse", "sql_formatted_salaries"])
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search("Exchange|Python", plan_of(job))


@pytest.mark.parametrize("job", ["manager_vs_department", "staff_with_manager"])
def test_manager_reports_scan_salary_history_once(plan_of, monkeypatch, job):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    for module in ("plans.reports.managers", "sources.scratch"):
        monkeypatch.setattr(f"crewledger.{module}.stage", explain_and_stage)
    assert (
        len(
            [
                scan
                for scan in find_parquet_scans(plan_of(job), "salary")
                if "to_date#" in scan
            ]
        )
        == 1
    )


def test_anomaly_scoring_avoids_joining_back_to_salary_history(plan_of):
    plan = plan_of("pay_anomaly_scores")
    assert not re.search(r"Join \[emp_no|Exchange hashpartitioning", plan)
