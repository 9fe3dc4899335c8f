"""Raw and adjusted gender pay gap, estimated by exact least squares.

Least squares needs only sums of cross-products. Spark aggregates employees to the count, means and covariances of each
(department, title) cell. The higher-cardinality factor is absorbed in Spark by demeaning within its levels. Only the
normal equations for the variables and the other factor's dummy variables are collected to the driver.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    expr,
    inline,
    log,
    struct,
    unix_date,
    xxhash64,
)

from crewledger.functions.text import is_gender
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage, temporary_scratch

# Order matters: the controls, then the variable of interest, then the outcome.
_VARIABLES = ("born", "hired", "paid_from", "female", "log_salary")
_VARIABLE_PAIRS = list(product(_VARIABLES, repeat=2))
_FACTORS = ("dept_no", "title")
# A variable is treated as collinear with earlier ones if less than this fraction of its variance is unexplained.
_TOLERANCE = 1e-10


def adjusted_gender_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the gender pay gap before and after controlling for department, title, age, service and date.

    ``female_coefficient`` is the effect on the log of the latest salary, and ``gap_pct`` is that effect in percent.
    Both are null if the effect is not identifiable, such as when gender is collinear with the other variables.
    """
    features_df = (
        join_latest_records(
            Extracts(spark, source_dir), "dept_emp", "titles", "salaries"
        )
        .filter("salary > 0 AND birth_date IS NOT NULL AND hire_date IS NOT NULL")
        .filter(is_gender("F") | is_gender("M"))
        .select(
            *_FACTORS,
            *(
                unix_date(name)
                for name in ("birth_date", "hire_date", "salary_from_date")
            ),
            is_gender("F").cast("int"),
            log("salary"),
        )
        .toDF(*_FACTORS, *_VARIABLES)
    )
    with temporary_scratch(spark):
        cell_stats = stage(_compute_cell_stats(features_df))
        headcount, raw_gap, *cardinalities = _compute_totals(cell_stats)
        dummy_factor, absorbed_factor = (
            factor for _, factor in sorted(zip(cardinalities, _FACTORS))
        )
        adjusted_gap = (
            _solve_last_coefficient(
                _build_normal_equations(cell_stats, dummy_factor, absorbed_factor)
            )
            if headcount
            else None
        )
    return spark.sql(
        "SELECT model, bigint(:headcount) AS headcount, female_coefficient, 100 * expm1(female_coefficient) AS gap_pct "
        "FROM VALUES ('raw', double(:raw)), ('adjusted', double(:adjusted)) AS models(model, female_coefficient)",
        {"headcount": headcount or 0, "raw": raw_gap, "adjusted": adjusted_gap},
    )


def _compute_cell_stats(features_df: DataFrame) -> DataFrame:
    """Compute the headcount (``people``), variable means and covariances (``spread``) per department and title."""
    return features_df.groupBy(*_FACTORS).agg(
        count("*").alias("people"),
        F.sum("female").alias("women"),
        F.sum(expr("female * log_salary")).alias("womens_total"),
        *(avg(name).alias(name) for name in _VARIABLES),
        array(*(covar_pop(*sorted(pair)) for pair in _VARIABLE_PAIRS)).alias("spread"),
    )


def _compute_totals(cell_stats: DataFrame) -> tuple:
    """Return the headcount, the raw gender gap in mean log salary, and each factor's approximate cardinality."""
    female_mean = "try_divide(sum(womens_total), sum(women))"
    male_mean = (
        "try_divide(sum(people * log_salary - womens_total), sum(people - women))"
    )
    cardinalities = (f"approx_count_distinct({factor}, 0.1)" for factor in _FACTORS)
    return cell_stats.selectExpr(
        "sum(people)", f"{female_mean} - {male_mean}", *cardinalities
    ).first()


def _build_normal_equations(
    cell_stats: DataFrame, dummy_factor: str, absorbed_factor: str
) -> np.ndarray:
    """Build the Gram matrix of the ``dummy_factor`` indicators and the variables, demeaned within ``absorbed_factor``.

    Each level of ``absorbed_factor`` has at most one cell per level of the lower-cardinality factor, which bounds
    the size of its window partition.
    """
    absorbed_window = Window.partitionBy(absorbed_factor)
    group_size = F.sum("people").over(absorbed_window)
    sibling_cell = struct(
        xxhash64(dummy_factor).alias("other"), col("people").alias("others")
    )
    demeaned_df = cell_stats.select(
        xxhash64(dummy_factor).alias("level"),
        "people",
        "spread",
        *(
            (
                col(name)
                - F.sum(col(name) * col("people")).over(absorbed_window) / group_size
            ).alias(name)
            for name in _VARIABLES
        ),
        group_size.alias("total"),
        collect_list(sibling_cell).over(absorbed_window).alias("mates"),
    )
    scatter_terms = (
        f"people * (spread[{index}] + {left} * {right})"
        for index, (left, right) in enumerate(_VARIABLE_PAIRS)
    )
    per_cell_terms = [*(f"people * {name}" for name in _VARIABLES), *scatter_terms]
    sums_df = (
        demeaned_df.select("*", inline("mates"))
        .groupBy("level", "other")
        .agg(
            expr("sum(people * (int(level = other) - others / total))"),
            *(expr(f"sum(if(level = other, {term}, 0))") for term in per_cell_terms),
        )
    )
    row_levels, col_levels, dummy_products, *values = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    levels = np.unique(row_levels)
    values = np.column_stack(values)[row_levels == col_levels]
    num_vars = len(_VARIABLES)
    dummy_block = np.zeros((len(levels), len(levels)))
    dummy_block[
        np.searchsorted(levels, row_levels), np.searchsorted(levels, col_levels)
    ] = dummy_products
    cross_block = values[np.argsort(row_levels[row_levels == col_levels]), :num_vars]
    return np.block(
        [
            [dummy_block, cross_block],
            [
                cross_block.T,
                values[:, num_vars:].sum(axis=0).reshape(num_vars, num_vars),
            ],
        ]
    )


def _solve_last_coefficient(gram: np.ndarray) -> float | None:
    """Solve for the last regressor's coefficient by Gaussian elimination. The final row and column hold the outcome.

    Collinear controls are skipped. Returns None if the last regressor is itself collinear with the controls.
    """
    pivot_thresholds = _TOLERANCE * np.maximum(np.diag(gram), 1.0)
    for control in range(len(gram) - 2):
        pivot = gram[0, 0]
        column = gram[1:, 0]
        gram = gram[1:, 1:]
        if pivot > pivot_thresholds[control]:
            gram = gram - np.outer(column, column) / pivot
    return float(gram[0, 1] / gram[0, 0]) if gram[0, 0] > pivot_thresholds[-2] else None
