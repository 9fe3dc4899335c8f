"""Employee attrition risk model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    substring_index,
)

from crewledger.functions.text import normalize_text
from crewledger.models.additive import AdditiveModel
from crewledger.models.expected_salary import fit_pay_model
from crewledger.operators.latest import get_group_max
from crewledger.plans.timeline.as_of import get_employee_states_as_of
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage

HORIZON_MONTHS = 24

# Ridge penalty, equivalent to a prior that a category level changes the odds of leaving by about 10%.
_L2_PENALTY = 100

# Risk may be nonlinear in age, so each five-year band from age 50 gets its own slope (piecewise linear).
_AGE_BANDS = {f"years_past_{start}": start for start in range(50, 70, 5)}
_EXPERIENCE_FEATURES = ("age", "log_service")
_POSITION_FEATURES = ("dept_no", "grade", "trade")


def attrition_risk_model(
    spark: SparkSession,
    source_dir: str,
    learn_on: date = date(2021, 1, 1),
    score_on: date = date(2023, 1, 1),
) -> DataFrame:
    """Estimate each active employee's probability of leaving within two years, alongside the actual outcome.

    A logistic regression is trained on employees active on ``learn_on`` and scores those active on ``score_on``.
    The only features are age, length of service, department and title as of that date, and the salary's deviation
    from the pay predicted by those four.
    """
    tables = Extracts(spark, source_dir)
    latest_end_dates = get_group_max(tables["dept_emp"], ["emp_no"], ["to_date"])
    states = get_employee_states_as_of(
        tables, {"learn_": learn_on, "score_": score_on}
    ).drop("first_name", "last_name", "gender")
    states = stage(states.join(latest_end_dates, "emp_no"))
    train_df, score_df = _build_cohort(states, "learn_", learn_on), _build_cohort(
        states, "score_", score_on
    )

    num_rows, num_leavers = train_df.agg(count("*"), count_if("has_left")).first()
    if num_leavers in (0, num_rows):
        return score_df.select(
            "emp_no",
            "has_left",
            lit((num_leavers + 0.5) / (num_rows + 1)).alias("risk"),
        )
    predict_pay = fit_pay_model(train_df, _EXPERIENCE_FEATURES, _POSITION_FEATURES)
    train_df, score_df = (
        predict_pay(cohort).withColumn(
            "pay_premium", expr("log_pay - expected_log_pay")
        )
        for cohort in (train_df, score_df)
    )
    numeric_features = (*_EXPERIENCE_FEATURES, *_AGE_BANDS, "pay_premium")
    model = AdditiveModel.fit(
        train_df,
        "has_left",
        numeric_features,
        _POSITION_FEATURES,
        _L2_PENALTY,
        logistic=True,
    )
    return model.predict(score_df, "risk").select("emp_no", "has_left", "risk")


def _build_cohort(states: DataFrame, prefix: str, as_of_date: date) -> DataFrame:
    """Build features and labels for employees active on ``as_of_date``.

    Log pay is centred on that date's mean, so inflation is not mistaken for a raise.
    """
    active_df = states.filter(f"{prefix}present")
    title = normalize_text(f"{prefix}title")
    log_pay = log(f"{prefix}salary")
    mean_log_pay = active_df.agg(avg(log_pay)).first()[0] or 0.0
    age, service_years = (
        datediff(lit(as_of_date), start) / 365.25
        for start in ("birth_date", "hire_date")
    )
    return active_df.select(
        "emp_no",
        (col("to_date") <= add_months(lit(as_of_date), HORIZON_MONTHS)).alias(
            "has_left"
        ),
        col(f"{prefix}dept_no").alias("dept_no"),
        # A title's first and last words are much less sparse as features than the full title.
        substring_index(title, " ", 1).alias("grade"),
        substring_index(title, " ", -1).alias("trade"),
        age.alias("age"),
        *(
            least(greatest(age - start, lit(0)), lit(5)).alias(name)
            for name, start in _AGE_BANDS.items()
        ),
        log1p(F.abs(service_years)).alias("log_service"),
        (log_pay - mean_log_pay).alias("log_pay"),
    )
