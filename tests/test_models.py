"""Validate the models against reference solutions, held-out data and injected anomalies."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from crewledger import models
from crewledger.jobs import JOBS, load_reference_sql
from crewledger.models.segments import split_highest_variance_segment
from crewledger.sources.extracts import SCHEMAS
from tests.datasets import make_edge_case_company, make_small_company
from tests.support import (
    assert_same_rows,
    data_folder,
    create_df,
    query,
    collect_rows,
    write_extracts,
)


@pytest.fixture(scope="module")
def sample():
    return data_folder("sf0.01")


def copy_with_replacements(folder, target, **replacements):
    """Copy a source folder, replacing the given tables with the results of queries over the original."""
    tables = {
        name: query(folder, replacements.get(name, f"FROM {name}")).fetchall()
        for name in SCHEMAS
    }
    return write_extracts(target, tables)


def make_company_with_titles(num_titles, employees_per_title):
    """Build synthetic employees whose salary is determined by their title, with about 3% noise."""
    rng = np.random.default_rng(0)
    period = ("2010-01-01", "open")
    emp_nos = range(num_titles * employees_per_title)
    amounts = np.exp(
        rng.normal(11, 0.5, num_titles)[np.array(emp_nos) % num_titles]
        + rng.normal(0, 0.03, len(emp_nos))
    )
    attributes = rng.integers(0, [28, 2, 9], (len(emp_nos), 3)).tolist()
    return {
        "employees": [
            (
                i,
                date(1970, 1, 1 + attributes[i][0]),
                "A",
                "B",
                "FM"[attributes[i][1]],
                period[0],
            )
            for i in emp_nos
        ],
        "dept_emp": [(i, f"d{attributes[i][2]}", *period) for i in emp_nos],
        "titles": [(i, f"Title {i % num_titles}", *period) for i in emp_nos],
        "salaries": [(i, int(amounts[i]), *period) for i in emp_nos],
    }


@pytest.mark.parametrize("job", models.__all__)
def test_models_handle_empty_tables(spark, empty, job):
    assert JOBS[job](spark, empty).count() == (2 if job == "adjusted_gender_gap" else 0)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_predictions_stay_in_range_on_edge_cases(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert all(
        0 < row.expected_salary < np.inf
        for row in models.expected_salary_model(spark, folder).collect()
    )
    assert all(
        0 <= row.risk <= 1
        for row in models.attrition_risk_model(spark, folder).collect()
    )
    assert all(
        row.segment in range(6)
        for row in models.workforce_segments(spark, folder).collect()
    )
    assert all(
        np.isfinite(row.forecast)
        for row in models.payroll_forecast(spark, folder).collect()
    )
    scored_rows = collect_rows(models.pay_anomaly_scores(spark, folder))
    assert all(0 <= row[-1] < np.inf for row in scored_rows)
    assert_same_rows(
        [row[:4] for row in scored_rows], query(folder, "FROM salaries").fetchall()
    )


@pytest.mark.parametrize(
    "seed", [None, 7, 9, 10], ids=lambda seed: f"awkward {seed}" if seed else "sample"
)
def test_gender_gap_matches_numpy_least_squares(spark, sample, tmp_path, seed):
    folder = write_extracts(tmp_path, make_edge_case_company(seed)) if seed else sample
    sql = f"""
        SELECT gender_group = 'F' AS female, 1 AS intercept, epoch(birth_date) / 1e8, epoch(hire_date) / 1e8,
            epoch(salary_from_date) / 1e8, dept_no, title, ln(salary) AS outcome
        FROM ({load_reference_sql("paid_people")})
        WHERE salary > 0 AND birth_date IS NOT NULL AND hire_date IS NOT NULL AND gender_group <> 'other'
    """
    employees = query(folder, sql).df()
    outcome = employees.pop("outcome")
    design_matrix = pd.get_dummies(
        employees, columns=["dept_no", "title"], dummy_na=True
    ).to_numpy(float)
    expected = []
    for model, features in (("raw", design_matrix[:, :2]), ("adjusted", design_matrix)):
        coefficient = np.linalg.lstsq(features, outcome, rcond=None)[0][0]
        is_identifiable = np.linalg.matrix_rank(features) > np.linalg.matrix_rank(
            features[:, 1:]
        )
        gap = (
            (coefficient, 100 * np.expm1(coefficient))
            if is_identifiable
            else (None, None)
        )
        expected.append((model, len(employees), *gap))
    assert_same_rows(models.adjusted_gender_gap(spark, folder), expected)


def test_adjusted_gender_gap_is_null_when_title_is_collinear_with_gender(
    spark, tmp_path
):
    tables = make_small_company()
    tables["titles"] = [
        (emp_no, f"Clerk {gender}", hire_date, "open")
        for emp_no, *_, gender, hire_date in tables["employees"]
    ]
    raw, adjusted = models.adjusted_gender_gap(
        spark, write_extracts(tmp_path, tables)
    ).collect()
    assert (
        raw.female_coefficient > 0
        and adjusted.female_coefficient is None
        and adjusted.gap_pct is None
    )


def test_expected_salary_beats_median_baseline_without_holdout_leakage(
    spark, sample, tmp_path
):
    predictions = (
        models.expected_salary_model(spark, sample)
        .toPandas()
        .set_index("emp_no")
        .sort_index()
    )
    sql = f"""
        SELECT emp_no, salary, coalesce(day(birth_date) <= 6, false) AS held_out
        FROM ({load_reference_sql("employee_snapshot")}) ORDER BY emp_no
    """
    expected = query(sample, sql).df().set_index("emp_no")
    assert (
        predictions[["salary", "held_out"]].astype(float).equals(expected.astype(float))
    )
    training = predictions.query("salary > 0 and not held_out")
    held_out = predictions.query("salary > 0 and held_out")
    error = np.log(held_out.expected_salary / held_out.salary).abs().mean()
    assert error < 0.6 * np.log(training.salary.median() / held_out.salary).abs().mean()

    tripled_holdout_sql = """
        SELECT emp_no, if(day(birth_date) <= 6, salary * 3, salary), from_date, to_date
        FROM salaries LEFT JOIN employees USING (emp_no)
    """
    refit_predictions = models.expected_salary_model(
        spark, copy_with_replacements(sample, tmp_path, salaries=tripled_holdout_sql)
    ).toPandas()
    assert np.allclose(
        refit_predictions.sort_values("emp_no").expected_salary,
        predictions.expected_salary,
        rtol=1e-6,
    )


def test_attrition_risk_ranks_leavers_higher_without_temporal_leakage(
    spark, sample, tmp_path
):
    predictions = (
        models.attrition_risk_model(spark, sample).toPandas().sort_values("emp_no")
    )
    sql = """
        SELECT emp_no, max(to_date) <= '2025-01-01' FROM dept_emp SEMI JOIN employees USING (emp_no)
        GROUP BY emp_no HAVING bool_or(from_date <= '2023-01-01' AND to_date > '2023-01-01')
    """
    assert_same_rows(
        zip(predictions.emp_no, predictions.has_left), query(sample, sql).fetchall()
    )
    num_leavers = predictions.has_left.sum()
    num_stayers = (~predictions.has_left).sum()
    concordant_pairs = (
        predictions.risk.rank()[predictions.has_left].sum()
        - num_leavers * (num_leavers + 1) / 2
    )
    assert concordant_pairs / (num_leavers * num_stayers) > 0.6
    assert predictions.risk.mean() == pytest.approx(
        predictions.has_left.mean(), abs=0.05
    )

    point_in_time_queries = {name: f"""
            SELECT * REPLACE (if(to_date > '2023-01-01', DATE '9999-01-01', to_date) AS to_date)
            FROM {name} WHERE (from_date > '2023-01-01') IS NOT TRUE OR '{name}' = 'dept_emp'
        """ for name in ("dept_emp", "salaries", "titles")}
    refit_predictions = models.attrition_risk_model(
        spark, copy_with_replacements(sample, tmp_path, **point_in_time_queries)
    ).toPandas()
    assert np.allclose(
        refit_predictions.sort_values("emp_no").risk, predictions.risk, atol=1e-6
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    employees = models.workforce_segments(spark, sample).toPandas()
    features = employees[["age_years", "service_years", "log_salary"]]
    sql = f"""
        SELECT emp_no, (hire_date - birth_date) / 365, (salary_from_date - hire_date) / 365, ln(salary)
        FROM ({load_reference_sql("employee_snapshot")}) WHERE salary > 0 AND hire_date - birth_date IS NOT NULL
    """
    assert_same_rows(
        employees.drop(columns="segment").itertuples(index=False),
        query(sample, sql).fetchall(),
    )
    z_scores = (features - features.mean()) / features.std()
    residuals = z_scores - z_scores.groupby(employees.segment).transform("mean")
    assert set(employees.segment) == set(range(6))
    assert (residuals**2).sum().sum() < 0.36 * (z_scores**2).sum().sum()


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_forecast_beats_naive_baseline(spark, scale, most_error):
    sql = f"""
        SELECT dept_no, month::DATE, sum(salary) FILTER (pay.from_date <= month AND month < pay.to_date)
        FROM (
            SELECT *, unnest(generate_series(DATE '2023-12-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS month
            FROM ({load_reference_sql("latest_department")}) WHERE dept_no IS NOT NULL
        ) LEFT JOIN (SELECT DISTINCT * FROM salaries) AS pay USING (emp_no)
        GROUP BY ALL
    """
    payrolls = {
        (dept_no, month): total or 0
        for dept_no, month, total in query(data_folder(scale), sql).fetchall()
    }
    rows = models.payroll_forecast(spark, data_folder(scale)).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, payrolls[key]) for key in payrolls if key[1].year == 2024],
    )
    naive_error = sum(
        abs(row.payroll - payrolls[row.dept_no, date(2023, 12, 1)]) for row in rows
    )
    assert (
        sum(abs(row.payroll - row.forecast) for row in rows) < most_error * naive_error
    )


def test_forecast_does_not_use_data_from_forecast_year(spark, tmp_path):
    folder = data_folder("sf0.001")
    truncated_folder = copy_with_replacements(
        folder, tmp_path, salaries="FROM salaries WHERE from_date <= '2023-12-01'"
    )
    forecasts = [
        models.payroll_forecast(spark, source).drop("payroll")
        for source in (folder, truncated_folder)
    ]
    assert_same_rows(forecasts[0], collect_rows(forecasts[1]))


def test_injected_anomalies_score_above_normal_rows(spark, sample, tmp_path):
    # Inject synthetic anomalies: multiply or divide some salaries by 3, and mark them with amounts ending in 777.
    anomalies_sql = """
        SELECT emp_no, CASE hash(emp_no, from_date) % 400
            WHEN 0 THEN salary * 3 // 1000 * 1000 + 777
            WHEN 1 THEN salary // 3000 * 1000 + 777
            ELSE salary - (salary % 1000 = 777)::INTEGER
        END, from_date, to_date FROM salaries
    """
    scored = models.pay_anomaly_scores(
        spark, copy_with_replacements(sample, tmp_path, salaries=anomalies_sql)
    ).toPandas()
    positive = scored[scored.salary > 0]
    is_injected = positive.salary % 1000 == 777
    in_top_two_percent = positive.anomaly_score > positive.anomaly_score.quantile(0.98)
    assert is_injected.sum() > 300 and in_top_two_percent[is_injected].mean() > 0.9
    assert scored.anomaly_score[
        ~(scored.salary > 0)
    ].min() > positive.anomaly_score.quantile(0.98)


@pytest.mark.parametrize("periods", [1, 2, 3])
def test_anomaly_spanning_consecutive_periods_ranks_highest(spark, tmp_path, periods):
    # The salaries and the anomaly are synthetic.
    rng = np.random.default_rng(periods)
    anomaly_keys = [(7, 2004 + offset) for offset in range(periods)]
    salaries = [
        (
            emp_no,
            int(base_salary * 1.03 ** (year - 2000))
            * (10 if (emp_no, year) in anomaly_keys else 1),
            f"{year}-01-01",
            "open",
        )
        for emp_no, base_salary in enumerate(rng.normal(50_000, 5_000, 160))
        for year in range(2000, 2010)
    ]
    scored_df = models.pay_anomaly_scores(
        spark, write_extracts(tmp_path, {"salaries": salaries})
    )
    top_df = scored_df.orderBy(desc("anomaly_score")).limit(periods)
    assert_same_rows(top_df.select("emp_no", F.year("from_date")), anomaly_keys)


def test_same_day_salaries_count_as_one_neighbour(spark, tmp_path):
    # The salaries are synthetic. The second and third dates have the same geometric mean.
    amounts = [
        (2000, 400),
        (2001, 100),
        (2001, 100),
        (2001, 6400),
        (2001, None),
        (2002, 400),
        (2003, 9),
    ]
    salaries = [
        (1, amount, f"{year}-01-01", "open")
        for year, amount in [*amounts, *[(2003, 9)] * 6]
    ]
    scored_df = models.pay_anomaly_scores(
        spark, write_extracts(tmp_path, {"salaries": salaries})
    )
    assert_same_rows(
        scored_df.where("salary = 400").select("own_score"), [(0.0,), (0.0,)]
    )


def test_anomaly_scores_do_not_depend_on_skew_threshold(spark, request, awkward):
    expected = collect_rows(models.pay_anomaly_scores(spark, awkward))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(models.pay_anomaly_scores(spark, awkward), expected)


def test_expected_salary_handles_high_cardinality_titles(spark, tmp_path):
    predictions = models.expected_salary_model(
        spark, write_extracts(tmp_path, make_company_with_titles(6_000, 10))
    ).toPandas()
    training = predictions.query("not held_out")
    held_out = predictions.query("held_out")
    error = np.log(held_out.expected_salary / held_out.salary).abs().mean()
    assert error < 0.2 * np.log(training.salary.median() / held_out.salary).abs().mean()


def test_gender_gap_handles_high_cardinality_titles(spark, tmp_path):
    tables = make_company_with_titles(3_000, 4)
    employees = pd.DataFrame(
        (
            employee[4] == "F",
            employee[1].day,
            assignment[1],
            title[1],
            np.log(salary[1]),
        )
        for employee, assignment, title, salary in zip(*tables.values())
    ).set_axis(["female", "born", "dept_no", "title", "outcome"], axis=1)
    titles = employees.pop("title")
    variables = pd.get_dummies(employees).astype(float)
    demeaned = variables - variables.groupby(titles).transform("mean")
    outcome = demeaned.pop("outcome")
    _, adjusted = models.adjusted_gender_gap(
        spark, write_extracts(tmp_path, tables)
    ).collect()
    assert adjusted.female_coefficient == pytest.approx(
        np.linalg.lstsq(demeaned, outcome)[0][0], rel=1e-8
    )


def test_empty_segment_is_filled_by_splitting_highest_variance_segment(spark):
    employees_df = create_df(
        spark,
        [(0, 1.0), (0, 2.0), (1, 10.0), (1, 30.0), (1, 30.0)],
        "segment int, pay double",
    )
    split_df = split_highest_variance_segment(employees_df, [col("pay")], 2)
    assert_same_rows(split_df, [(0, 1.0), (0, 2.0), (1, 10.0), (2, 30.0), (2, 30.0)])
