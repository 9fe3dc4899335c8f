"""Test reuse of intermediate results between batch steps. All employees and amounts are synthetic."""

from __future__ import annotations

import re

import pytest

from crewledger.plans import reports
from crewledger.plans.batch import store_workforce_tables
from crewledger.sources.store import ROWS, Store, PendingWrite
from tests.support import assert_matches_sql, collect_rows, write_extracts

COMPANY = {
    "employees": [
        (1, "1970-01-01", "Ada", "Ames", "F", "2000-01-01"),
        (2, "1975-06-01", "Bea", "Bell", "f", "2001-01-01"),
        (3, None, "Cy", "Cole", None, "2002-01-01"),
    ],
    "departments": [("d001", "Sales"), ("d002", None)],
    "dept_emp": [(1, "d001", "2000-01-01", "open"), (2, "d002", "2001-01-01", "open")],
    "salaries": [
        (emp_no, salary, "2002-01-01", "open")
        for emp_no, salary in [(1, 100), (2, 300), (3, 700), (9, 1500)]
    ],
}


def test_reports_avoid_full_rescans_of_employee_tables(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    original_put, dfs_by_path = PendingWrite.put, {}

    def spy_put(write, rows, part=ROWS):
        dfs_by_path[write.path(part)] = rows
        return original_put(write, rows, part)

    monkeypatch.setattr(PendingWrite, "put", spy_put)
    store = Store(spark, tmp_path)
    tables = store_workforce_tables(store, awkward)
    summary_df, comparison_df = (
        dfs_by_path[store[name].paths()[0]]
        for name in ("summary_report", "manager_vs_department")
    )

    for name in ("age_at_hire", "latest_salary", "employee_snapshot"):
        assert set(summary_df.inputFiles()).isdisjoint(tables[name].inputFiles())
    assert collect_rows(tables["summary_report"]) == collect_rows(
        reports.summary_report(spark, awkward)
    )

    comparison_df.explain()
    (names_scan,) = re.findall(
        r"FileScan parquet \[[^\]]*\blast_name#.*", capsys.readouterr().out
    )
    assert "IsNotNull(mgr_dept)" in names_scan
    assert_matches_sql(
        tables["manager_vs_department"], awkward, "manager_vs_department"
    )


@pytest.mark.parametrize("repeated", ["employees", "departments"])
def test_batch_summary_matches_standalone_report_with_duplicate_keys(
    spark, tmp_path, repeated
):
    source = write_extracts(
        tmp_path / "in",
        COMPANY | {repeated: [COMPANY[repeated][0], *COMPANY[repeated]]},
    )
    tables = store_workforce_tables(Store(spark, tmp_path / "out"), source)
    assert collect_rows(tables["summary_report"]) == collect_rows(
        reports.summary_report(spark, source)
    )
