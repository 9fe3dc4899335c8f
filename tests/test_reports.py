"""Tests for the standard reports, using a dataset small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from crewledger.plans import exports, records, reports
from crewledger.plans.records.snapshot import MULTIPLE_MANAGER_ROLES
from crewledger.session import temporary_settings
from crewledger.sources.store import COLUMN_VIOLATIONS, KEY_VIOLATIONS, Store
from tests.datasets import make_small_company
from tests.support import (
    assert_same_rows,
    data_folder,
    day,
    query,
    collect_rows,
    write_extracts,
)


def test_summary(spark, small):
    assert collect_rows(reports.summary_report(spark, small)) == [
        ("2.4.a.i", "Age at Hire Date using 365", "31.557", "30.548", "4.380"),
        ("2.4.a.i", "Age at Hire Date using 365.25", "31.536", "30.527", "4.377"),
        ("2.4.a.ii", "Salaries", "$68,300.100", "$65,000.000", "$24,189.216"),
        ("2.4.a.iii", "Salaries:  Female", "$75,666.667", "$82,000.000", "$18,339.393"),
        ("2.4.a.iii", "Salaries:  Male", "$65,143.000", "$60,000.000", "$26,959.311"),
    ]


def test_summary_reports_null_statistics_as_violations_except_median(
    spark, empty, tmp_path, caplog
):
    assert reports.summary_report(spark, empty, tmp_path).count() == 5
    assert_same_rows(
        Store(spark, tmp_path)["summary_report"].read(COLUMN_VIOLATIONS),
        [
            ("avg_formatted_value", "not_null", 5),
            ("stddev_formatted_value", "not_null", 5),
        ],
    )
    assert "2 findings" in caplog.text


def test_salary_by_department(spark, small):
    assert_same_rows(
        reports.salary_by_department(spark, small),
        [
            (None, None, "$40,000.000", "$40,000.000", None),
            ("d001", "Marketing", "$66,667.000", "$60,000.000", "$20,816.260"),
            ("d002", "Finance", "$69,500.000", "$70,500.000", "$11,090.537"),
            ("d003", "Research", "$45,000.000", "$45,000.000", None),
            ("d004", "Legal", "$120,000.000", "$120,000.000", None),
        ],
    )


def test_manager_vs_department(spark, small):
    marketing, finance = collect_rows(reports.manager_vs_department(spark, small))
    assert marketing[:7] == (
        "d001",
        "Marketing",
        "$55,000.500",
        "$55,000.500",
        "$90,000.000",
        "Ada Ames",
        1,
    )
    assert marketing[7:] == (
        "48.275%",
        "48.275%",
        "63.635%",
        "-38.888%",
        "63.635%",
        "-38.888%",
    )
    assert finance[:7] == (
        "d002",
        "Finance",
        "$74,333.333",
        "$71,000.000",
        "$55,000.000",
        "Di Dunn",
        4,
    )
    assert finance[7:] == (
        "29.897%",
        "25.397%",
        "-26.009%",
        "35.152%",
        "-22.535%",
        "29.091%",
    )


def test_managers_with_ties_missing_salary_or_multiple_departments(spark, tmp_path):
    tables = make_small_company()
    # Employee 9 has no latest salary, ties with employee 1 and started later. Employee 4 also manages d003.
    tables["dept_manager"] += [
        (9, "d001", "1999-01-01", "open"),
        (4, "d003", "2001-01-01", "open"),
    ]
    source = write_extracts(tmp_path / "in", tables)
    store = Store(spark, tmp_path / "out")

    marketing, _, research = collect_rows(reports.manager_vs_department(spark, source))
    assert marketing[2:] == (
        "$55,000.500",
        "$55,000.500",
        None,
        "Ivy Ince",
        9,
        *[None] * 6,
    )
    assert (research[0], research[6]) == ("d003", 4)

    snapshot_df = records.employee_snapshot(spark, source, store.folder.path)
    assert (
        snapshot_df.count() == 11
        and snapshot_df.filter("emp_no = 4").first().mgr_dept == "d002"
    )
    assert collect_rows(store["employee_snapshot"].read(MULTIPLE_MANAGER_ROLES)) == [
        (4, "repeated_key", 2)
    ]

    assert records.latest_manager(spark, source, store.folder.path).count() == 5
    assert collect_rows(store["latest_manager"].read(KEY_VIOLATIONS)) == [
        (4, "repeated_key", 2)
    ]
    assert_same_rows(
        store["latest_manager_dates"].read(),
        [(f"d00{code}", day("open")) for code in (1, 2, 3, 4)],
    )


def test_middle_values_are_stored(spark, small, tmp_path):
    stats_df = reports.salary_stats(spark, small, tmp_path)
    assert collect_rows(stats_df) == [
        (Decimal("68300.100"), "65,000.000", "65,000.000", Decimal("24189.216"))
    ]
    reports.age_at_hire_stats(spark, small, tmp_path)
    store = Store(spark, tmp_path)
    assert_same_rows(store["middle_salaries"].read(), [(5, 60000), (6, 70000)])
    assert_same_rows(
        store["middle_ages"].read(),
        [("365", 6, Decimal("30.548")), ("365.25", 6, Decimal("30.527"))],
    )


def test_manager_reports_are_sorted_by_department(spark):
    folder = data_folder("sf0.001")
    for report, column in (
        (reports.manager_vs_department, "dept_num"),
        (reports.manager_roster, "mgr_dept"),
    ):
        dept_codes = [row[column] for row in report(spark, folder).collect()]
        assert len(dept_codes) > 10 and dept_codes == sorted(dept_codes)


def test_extract_is_written_with_caption_as_column_name(spark, small, tmp_path):
    assert (
        exports.captioned_gender_extract(spark, small, tmp_path).columns[0] == "caption"
    )
    assert (
        Store(spark, tmp_path)["captioned_gender_extract"].read().columns[0]
        == "Exercise:  2.4.a.iii"
    )


def test_sorted_export_is_globally_sorted_in_file_name_order(spark, awkward, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = exports.sorted_salary_export(spark, awkward, tmp_path)
    files = sorted(
        Path(Store(spark, tmp_path)["sorted_salary_export"].paths()[0]).glob(
            "*.parquet"
        )
    )
    written = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    expected = query(
        awkward, "SELECT * FROM salaries ORDER BY salary NULLS FIRST"
    ).fetchall()
    assert len(files) > 4
    assert [(row[0], row[2]) for row in written] == [
        (position, row[1]) for position, row in enumerate(expected, 1)
    ]
    assert_same_rows([row[1:] for row in written], expected)
    assert_same_rows(result_df, written)
