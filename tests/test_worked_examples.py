"""Test temporal jobs against hand-calculated results, using four fictional employees."""

from __future__ import annotations

import pytest

from crewledger.jobs import JOBS
from tests.support import assert_same_rows, day, write_extracts

# Every annual salary gives a whole-dollar daily rate: 73,000 is 200, 36,500 is 100, and so on.
COMPANY = {
    "employees": [
        (1, "1970-01-01", "Ada", "Ames", "F", "2020-01-01"),
        (2, "1980-01-01", "Ben", "Bell", "M", "2020-01-01"),
        (3, "1990-01-01", "Cat", "Cole", "F", "2020-01-01"),
        (4, "1995-01-01", "Dov", "Dunn", "M", "2021-07-01"),
    ],
    "dept_emp": [
        (1, "d1", "2020-01-01", "open"),
        (2, "d1", "2020-01-01", "2021-01-01"),
        (2, "d2", "2021-01-01", "open"),
        (3, "d1", "2020-01-01", "2021-03-01"),
        (4, "d2", "2021-07-01", "open"),
    ],
    "dept_manager": [
        (1, "d1", "2020-01-01", "open"),
        (2, "d2", "2021-02-01", "open"),
        (1, "d2", "2021-06-01", "2021-08-01"),
    ],
    "salaries": [
        (1, 73_000, "2020-01-01", "open"),
        (2, 36_500, "2020-01-01", "2021-01-01"),
        (2, 36_500, "2020-01-01", "2021-01-01"),
        (2, 43_800, "2021-01-01", "open"),
        (3, 29_200, "2020-01-01", "2020-07-01"),  # unpaid in July
        (3, 32_850, "2020-08-01", "2021-04-01"),  # paid for a month after leaving
        (4, 54_750, "2021-07-01", "open"),
    ],
    "titles": [
        (1, "Lead", "2020-01-01", "open"),
        (2, "Clerk", "2020-01-01", "2021-01-01"),
        (2, "Analyst", "2021-01-01", "open"),
        (3, "Clerk", "2020-01-01", "2020-09-01"),
        (3, "Analyst", "2020-08-01", "2021-03-01"),
        (4, "Analyst", "2021-07-01", "open"),
        (4, "Analyst", "2022-01-01", "2021-12-01"),
        (4, "Analyst", None, None),
    ],
}
DECEMBER = day("2021-12-01")


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = write_extracts(tmp_path_factory.mktemp("worked"), COMPANY)
    return lambda job_name, **options: JOBS[job_name](spark, input_dir, **options)


def parse_period_dates(*rows: tuple) -> list[tuple]:
    """Parse the last two fields of each row as the period's start and end dates."""
    return [(*values, day(start), day(end)) for *values, start, end in rows]


def test_employee_timeline(run):
    assert_same_rows(
        run("employee_timeline").select(
            "emp_no", "dept_no", "title", "salary", "from_date", "to_date"
        ),
        parse_period_dates(
            (1, "d1", "Lead", 73_000, "2020-01-01", "open"),
            (2, "d1", "Clerk", 36_500, "2020-01-01", "2021-01-01"),
            (2, "d2", "Analyst", 43_800, "2021-01-01", "open"),
            (3, "d1", "Clerk", 29_200, "2020-01-01", "2020-07-01"),
            (3, "d1", "Clerk", None, "2020-07-01", "2020-08-01"),
            (3, "d1", "Analyst", 32_850, "2020-08-01", "2021-03-01"),
            (4, "d2", "Analyst", 54_750, "2021-07-01", "open"),
        ),
    )


def test_payroll_bridge(run):
    assert_same_rows(
        run("payroll_bridge", old_day=day("2020-06-01"), new_day=DECEMBER),
        [
            ("d1", 138_700, 0, -29_200, 0, -36_500, 0, 73_000),
            ("d2", 0, 54_750, 0, 36_500, 0, 7_300, 98_550),
        ],
    )


def test_payroll_coverage_gaps(run):
    assert_same_rows(
        run("payroll_coverage_gaps").select(
            "emp_no", "problem", "from_date", "to_date"
        ),
        parse_period_dates(
            (3, "unpaid_post", "2020-07-01", "2020-08-01"),
            (3, "paid_without_post", "2021-03-01", "2021-04-01"),
        ),
    )


def test_manager_coverage_gaps(run):
    assert_same_rows(
        run("manager_coverage_gaps").select(
            "dept_no", "problem", "from_date", "to_date"
        ),
        parse_period_dates(
            ("d2", "no_manager", "2021-01-01", "2021-02-01"),
            ("d2", "several_managers", "2021-06-01", "2021-08-01"),
        ),
    )


def test_title_change_rates(run):
    days_and_changes = {
        ("lead", "F"): (731, 0),
        ("clerk", "F"): (213, 1),
        ("clerk", "M"): (366, 1),
        ("analyst", "F"): (212, 0),
        ("analyst", "M"): (365 + 184, 0),
    }
    assert_same_rows(
        run("title_change_rates", observed_until=day("2022-01-01")),
        [
            (*group, days / 365, changes, 36_500 * changes / days)
            for group, (days, changes) in days_and_changes.items()
        ],
    )


def test_pay_inequality(run):
    """The Gini coefficient of two salaries is their difference divided by twice their sum."""
    assert_same_rows(
        run("pay_inequality_by_department"),
        [
            ("d1", 2, 40_150 / 211_700, 73_000 / 105_850),
            ("d2", 2, 10_950 / 197_100, 54_750 / 98_550),
        ],
    )


def test_pay_compression(run):
    expected = [("d2", "analyst", 54_750.0, 43_800.0, 1, 1, 1, -20.0)]
    assert_same_rows(run("pay_compression", day=DECEMBER, recent_days=365), expected)


def test_overdue_raises(run):
    assert_same_rows(
        run("overdue_raises", day=DECEMBER),
        [(1, "d1", 73_000, day("2020-01-01"), 366 + 334)],
    )


def test_yearly_payroll_cost(run):
    full_years = [(2022, 365), (2023, 365), (2024, 366)]
    assert_same_rows(
        run("yearly_payroll_cost"),
        [
            (
                2020,
                "d1",
                366 + 366 + 182 + 153,
                366 * 200 + 366 * 100 + 182 * 80 + 153 * 90,
            ),
            (2021, "d1", 365 + 59, 365 * 200 + 59 * 90),
            (2021, None, 31, 31 * 90),
            (2021, "d2", 365 + 184, 365 * 120 + 184 * 150),
            *((year, "d1", days, days * 200) for year, days in full_years),
            *((year, "d2", 2 * days, days * 270) for year, days in full_years),
        ],
    )


def test_history_period_audit(run):
    assert_same_rows(
        run("history_period_audit"),
        [
            ("salaries", 2, 1, 0, 0, 0, 0),
            ("salaries", 3, 0, 0, 0, 1, 0),
            ("titles", 3, 0, 0, 0, 0, 1),
            ("titles", 4, 0, 1, 1, 0, 0),
        ],
    )


def test_title_change_raises(run):
    """One of the two employees has no salary record for the day before the title change."""
    assert_same_rows(
        run("title_change_raises"), [("Clerk", "Analyst", 2, 1, 20.0, 20.0)]
    )


def test_manager_vs_department_by_year(run):
    premium_pct = 100 * (73_000 - 32_850) / 32_850
    assert_same_rows(
        run("manager_vs_department_by_year"),
        [
            (2020, "d1", 1, 73_000, 2, 32_850.0, 32_850.0, premium_pct, premium_pct),
            (2021, "d1", 1, 73_000, 1, 32_850.0, 32_850.0, premium_pct, premium_pct),
            *(
                (year, "d2", 2, 43_800, 1, 54_750.0, 54_750.0, -20.0, -20.0)
                for year in (2022, 2023, 2024)
            ),
        ],
    )


def test_reporting_chain_handles_cycle(spark, tmp_path):
    manager_by_employee = {4: 1, 1: 2, 2: 3, 3: 2}
    tables = {
        "employees": COMPANY["employees"],
        "dept_emp": [
            (emp_no, f"d{emp_no}", "2020-01-01", "open")
            for emp_no in manager_by_employee
        ],
        "dept_manager": [
            (manager_no, f"d{emp_no}", "2020-01-01", "open")
            for emp_no, manager_no in manager_by_employee.items()
        ],
    }
    assert_same_rows(
        JOBS["reporting_chain"](spark, write_extracts(tmp_path, tables)),
        [(4, 1, 3, 3, 0), (1, 2, 3, 2, 1), (2, 3, 3, 1, 3), (3, 2, 2, 1, 3)],
    )
