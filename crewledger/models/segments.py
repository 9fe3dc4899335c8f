"""Workforce segmentation: clustering employees by career and pay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    expr,
    lit,
    log,
    posexplode,
    when,
)

from crewledger.functions.dates import DAYS_PER_YEAR, days_between
from crewledger.models.features import compute_scales
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage

_FEATURE_COLUMNS = ("age_years", "service_years", "log_salary")


def workforce_segments(
    spark: SparkSession, source_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster employees with k-means on the z-scores of age at hire, length of service and log salary.

    A segment is empty only if there are fewer distinct points than segments.
    """
    features_df = stage(
        join_latest_records(Extracts(spark, source_dir), "salaries")
        .filter("salary > 0 AND birth_date IS NOT NULL AND hire_date IS NOT NULL")
        .select(
            "emp_no",
            days_between("hire_date", "birth_date") / DAYS_PER_YEAR,
            days_between("salary_from_date", "hire_date") / DAYS_PER_YEAR,
            log("salary"),
        )
        .toDF("emp_no", *_FEATURE_COLUMNS)
    )
    z_scores = [
        scale.score(name)
        for name, scale in compute_scales(features_df, _FEATURE_COLUMNS).items()
        if scale.stddev
    ]
    if not z_scores:
        return features_df.withColumn("segment", lit(0))
    vectors_df = features_df.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(k=segments, seed=1, tol=0.02, predictionCol="segment").fit(
        vectors_df
    )
    clustered_df = model.transform(vectors_df).drop("features")
    cluster_sizes = dict(enumerate(model.summary.clusterSizes))
    for segment in range(segments):
        if not cluster_sizes.get(segment):
            clustered_df = split_highest_variance_segment(
                clustered_df, z_scores, segment
            )
    return clustered_df


def split_highest_variance_segment(
    df: DataFrame, z_scores: Sequence[Column], new_segment: int
) -> DataFrame:
    """Split the segment with the largest sum of squared deviations along any one feature.

    Its rows that are above the segment's mean for that feature are reassigned to ``new_segment``.
    """
    best_split = (
        df.select("segment", posexplode(array(*z_scores)).alias("axis", "score"))
        .groupBy("segment", "axis")
        .agg(expr("var_pop(score) * count(*) AS scatter"), avg("score").alias("mean"))
        .filter("scatter > 0")
        .orderBy(desc("scatter"), "segment", "axis")
        .first()
    )
    if best_split is None:
        return df
    should_reassign = (col("segment") == best_split.segment) & (
        z_scores[best_split.axis] > best_split.mean
    )
    return df.withColumn(
        "segment", when(should_reassign, new_segment).otherwise(col("segment"))
    )
