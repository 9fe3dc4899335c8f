"""Compare approximate aggregates with exact counts and ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from crewledger.jobs import load_reference_sql
from crewledger.plans import pay
from crewledger.plans.pay.sketches import (
    PERCENTILES,
    medians_from_sketches,
    monthly_salary_sketches,
)
from tests.support import data_folder, query


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return (
        data_folder("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def assert_close_in_rank(estimate, sorted_values, quantile, rank_error):
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + rank_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - rank_error) * len(sorted_values) - 1
    )


def test_department_quantiles(spark, folder):
    sql = f"""
        SELECT dept_no, list(salary ORDER BY salary) FROM ({load_reference_sql("employee_snapshot")})
        WHERE salary IS NOT NULL GROUP BY dept_no
    """
    salaries = dict(query(folder, sql).fetchall())
    rows = {
        (row.dept_no, row.pct): row
        for row in pay.approx_salary_quantiles(spark, folder).collect()
    }
    assert len(rows) == len(salaries) * len(PERCENTILES)
    for dept_no, values in salaries.items():
        estimates = [rows[dept_no, pct].estimate for pct in PERCENTILES]
        assert estimates == sorted(estimates) and rows[dept_no, 50].salary_count == len(
            values
        )
        for pct, estimate in zip(PERCENTILES, estimates):
            assert_close_in_rank(estimate, values, pct / 100, 0.001)


def test_median_rollup_reads_only_stored_sketches(spark, folder, tmp_path):
    sql = """
        SELECT coalesce(label, 'all'), list(salary ORDER BY salary)
        FROM (SELECT year(from_date)::VARCHAR AS label, salary FROM salaries)
        WHERE label IS NOT NULL AND salary IS NOT NULL GROUP BY ROLLUP (label) HAVING count(*) > 0
    """
    salaries = dict(query(folder, sql).fetchall())
    medians_df = pay.approx_salary_median_rollup(spark, folder, tmp_path)
    assert all("monthly_salary_sketches" in path for path in medians_df.inputFiles())
    rows = medians_df.collect()
    assert {label: count for label, count, _ in rows} == {
        label: len(values) for label, values in salaries.items()
    }
    for label, _, estimate in rows:
        assert_close_in_rank(estimate, salaries[label], 0.5, 0.01)


def test_sketch_size_is_bounded_for_large_month(spark):
    sketch_df = monthly_salary_sketches(
        spark.range(2_000_000).selectExpr(
            "id AS salary", "DATE '2020-05-05' AS from_date"
        )
    )
    assert len(sketch_df.first().sketch) < 32_000
    assert medians_from_sketches(sketch_df).first().median_estimate == pytest.approx(
        1_000_000, abs=20_000
    )


def test_paid_headcount(spark, folder):
    sql = """
        SELECT range, list(DISTINCT emp_no) FROM salaries JOIN range(1995, 2025)
            ON from_date < make_date(range + 1, 1, 1) AND to_date > make_date(range, 1, 1)
        WHERE from_date < to_date GROUP BY range ORDER BY range
    """
    employees_by_year = dict(query(folder, sql).fetchall())
    rows = sorted(pay.approx_paid_headcount(spark, folder).collect())
    assert [row.pay_year for row in rows] == list(employees_by_year)
    seen_employees = set()
    for year, headcount, cumulative_headcount in rows:
        seen_employees.update(employees_by_year[year])
        assert headcount == pytest.approx(len(employees_by_year[year]), rel=0.05, abs=2)
        assert cumulative_headcount == pytest.approx(
            len(seen_employees), rel=0.05, abs=2
        )
