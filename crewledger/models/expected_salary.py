"""Expected salary model based on an employee's position and experience."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    dayofmonth,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
)

from crewledger.functions.text import normalize_text
from crewledger.models.additive import AdditiveModel
from crewledger.plans.records.latest import get_latest_salary_candidates
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage

# Ridge penalty, in rows: a category with about this many employees has its effect shrunk by half.
_PRIOR_WEIGHT = 0.5

_NUMERIC_FEATURES = {
    "pay_date": "unix_date(paid_from)",
    "age_at_hire": "datediff(hire_date, birth_date)",
    "service": "datediff(paid_from, hire_date)",
    "root_of_service": "sqrt(abs(datediff(paid_from, hire_date)))",
}


def fit_pay_model(
    train_df: DataFrame,
    numeric_features: Sequence[str],
    categorical_features: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    """Fit a ridge regression on rows with non-null ``log_pay`` and return a function that adds ``expected_log_pay``.

    Predictions are clipped to the range of the training labels, and are 0 if there is no training data.
    """
    train_df = train_df.filter("log_pay IS NOT NULL")
    num_rows, min_log_pay, max_log_pay = train_df.agg(
        count("*"), F.min("log_pay"), F.max("log_pay")
    ).first()
    if min_log_pay == max_log_pay:
        return lambda df: df.withColumn("expected_log_pay", lit(min_log_pay or 0.0))
    model = AdditiveModel.fit(
        train_df, "log_pay", numeric_features, categorical_features, _PRIOR_WEIGHT
    )
    clipped = least(greatest("expected_log_pay", lit(min_log_pay)), lit(max_log_pay))
    return lambda df: model.predict(df, "expected_log_pay").withColumn(
        "expected_log_pay", clipped
    )


def expected_salary_model(
    spark: SparkSession, source_dir: str, held_out_days: int = 6
) -> DataFrame:
    """Predict each employee's latest salary from department, title, age, service and date, to benchmark or impute pay.

    The model is a ridge regression on log salary. Employees born in the first ``held_out_days`` days of a month are
    flagged ``held_out`` and excluded from training, so they can be used to evaluate the model.
    """
    tables = Extracts(spark, source_dir)
    features_df = stage(
        join_latest_records(tables, "dept_emp", "titles")
        .join(get_latest_salary_candidates(tables["salaries"]), "emp_no", "left")
        .withColumn(
            "paid_from",
            coalesce(
                "from_date", greatest("title_from_date", "dept_from_date", "hire_date")
            ),
        )
        .select(
            "emp_no",
            expr("if(is_latest, salary, NULL) AS salary"),
            coalesce(dayofmonth("birth_date") <= held_out_days, lit(False)).alias(
                "held_out"
            ),
            "dept_no",
            normalize_text("title").alias("title"),
            *(
                expr(expression).alias(name)
                for name, expression in _NUMERIC_FEATURES.items()
            ),
        )
    )
    train_df = features_df.filter("NOT held_out").withColumn("log_pay", log("salary"))
    predict = fit_pay_model(train_df, list(_NUMERIC_FEATURES), ["dept_no", "title"])
    expected_salary = F.round(exp("expected_log_pay"), 2)
    return predict(features_df).select(
        "emp_no", "salary", "held_out", expected_salary.alias("expected_salary")
    )
