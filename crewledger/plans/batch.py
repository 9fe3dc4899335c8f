"""Run the full workforce batch and publish its tables to a catalog."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, when

from crewledger.operators.profiling import profile_columns
from crewledger.operators.reshape import (
    prepend_label_column,
    union_by_name,
    union_with_labels,
)
from crewledger.plans import records, statements
from crewledger.plans.records.snapshot import assemble_snapshot, store_snapshot
from crewledger.plans.reports.managers import compare_managers, list_manager_salaries
from crewledger.plans.reports.summaries import (
    summarize_ages,
    department_statistics,
    compute_gender_stats,
    pivot_gender_stats,
    rank_ages,
    rank_salaries,
    summarize_salaries,
    store_summary,
    compute_summary_stats,
    compute_summary_stats_from_reports,
)
from crewledger.session import run_concurrently
from crewledger.sources.catalog import publish_store, scan_table
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage
from crewledger.sources.store import KEY_VIOLATIONS, Store

__all__ = ["workforce_batch_run", "workforce_catalog_publish"]

KEYED_TABLES = (
    "latest_department",
    "latest_manager",
    "latest_salary",
    "age_at_hire",
    "employee_snapshot",
)

# Header of the empty first column in each captioned report.
REPORT_CAPTIONS = {
    "salary_by_department": "Exercise:  2.4.a.iv",
    "manager_vs_department": "Exercise:  2.4.b",
    "manager_salaries": "Exercise:  2.4.a.iv By Manager",
}


def workforce_batch_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    publish_to: str | None = None,
) -> DataFrame:
    """Load the statement files, then rebuild, validate and write every derived workforce table and report.

    Returns each table's ``row_count`` and, for tables keyed by employee, its ``bad_key_rows``. Key violations are
    reported without failing the run. Each table is overwritten in its own commit, so an interrupted run is safe to
    rerun. Steps read the stored output of upstream steps, and independent steps run concurrently. If ``publish_to``
    is set, the tables are published to that catalog namespace for SQL users.
    """
    store = Store(spark, output_dir)
    stored_tables = store_workforce_tables(store, source_dir, export_dir)
    if publish_to:
        publish_store(store, publish_to, list(stored_tables))
    return _build_table_inventory(store, stored_tables)


def workforce_catalog_publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    namespace: str = "crewledger",
    export_dir: str | None = None,
) -> DataFrame:
    """Run the batch, publish its tables and three captioned reports to the catalog, and profile their columns.

    Catalog entries in ``namespace`` switch to the new data only after every table is written, and other tables in the
    namespace are unaffected. An interrupted job is safe to rerun. Returns one row per published column, computed by
    reading through the catalog: ``row_count``, ``null_count`` and the exact ``distinct_count``.
    """
    store = Store(spark, output_dir)
    stored_tables = store_workforce_tables(store, source_dir, export_dir)
    reports = stored_tables | {
        "manager_salaries": list_manager_salaries(stored_tables["employee_snapshot"])
    }
    captioned = {
        f"captioned_{name}": prepend_label_column(reports[name], text)
        for name, text in REPORT_CAPTIONS.items()
    }
    run_concurrently(
        spark, lambda name: store[name].replace(captioned[name]), captioned
    )
    table_names = [*stored_tables, *captioned]
    publish_store(store, namespace, table_names)
    return profile_columns(
        {name: scan_table(spark, namespace, name) for name in table_names}
    )


def store_workforce_tables(
    store: Store, source_dir: str, export_dir: str | None = None
) -> dict[str, DataFrame]:
    """Build and write the twelve batch tables, and return them by name as read back from storage."""
    spark = store.folder.spark
    tables = Extracts(spark, source_dir)
    job_args = (spark, source_dir, store.folder.path)
    manager_terms = tables["dept_manager"]
    departments = tables["departments"]
    futures: dict[str, Future[DataFrame]] = {}

    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit(
            func: Callable[..., DataFrame], *args: object, **kwargs: object
        ) -> Future[DataFrame]:
            """Submit a step to the pool. Steps start in FIFO order, so a step can safely block on an earlier one."""
            return pool.submit(inheritable_thread_target(spark)(func), *args, **kwargs)

        def submit_table(
            name: str, func: Callable[..., DataFrame], *args: object, **kwargs: object
        ) -> None:
            futures[name] = submit(func, *args, **kwargs)

        def submit_report(
            name: str, build_report: Callable[..., DataFrame], *args: object
        ) -> None:
            submit_table(name, lambda: store[name].replace(build_report(*args)))

        submit_table(
            "statement_file_load", statements.statement_file_load, *job_args, export_dir
        )
        submit_table("latest_salary", records.latest_salary, *job_args, strict=False)
        submit_table(
            "latest_department", records.latest_department, *job_args, strict=False
        )
        submit_table("latest_manager", records.latest_manager, *job_args)
        submit_table("age_at_hire", records.age_at_hire, *job_args, strict=False)

        ages = futures["age_at_hire"].result()
        age_ranks = submit(rank_ages, ages)
        submit_report(
            "age_at_hire_stats", lambda: summarize_ages(age_ranks.result(), store)
        )
        salaries = futures["latest_salary"].result()
        salary_ranks = submit(rank_salaries, salaries)
        submit_report(
            "salary_stats", lambda: summarize_salaries(salary_ranks.result(), store)
        )

        latest_records = {
            "dept_emp": futures["latest_department"].result(),
            "salaries": salaries,
        }
        denormalized = assemble_snapshot(
            ages, latest_records, futures["latest_manager"].result(), departments
        )
        submit_table(
            "employee_snapshot",
            store_snapshot,
            store["employee_snapshot"],
            denormalized,
            manager_terms,
            strict=False,
        )

        snapshot = futures["employee_snapshot"].result()
        gender_stats = submit(stage, compute_gender_stats(snapshot))
        submit_report(
            "salary_stats_by_gender", lambda: pivot_gender_stats(gender_stats.result())
        )
        submit_report(
            "salary_by_department", department_statistics, snapshot, departments
        )
        managers = snapshot.filter("mgr_dept IS NOT NULL")
        submit_report(
            "manager_vs_department",
            compare_managers,
            snapshot,
            managers,
            manager_terms,
            departments,
        )

        if store["employee_snapshot"].read(KEY_VIOLATIONS).isEmpty():
            stats = compute_summary_stats_from_reports(
                age_ranks.result(), salary_ranks.result(), gender_stats.result()
            )
        else:
            # Recompute: duplicate employees or departments are weighted differently here than in the other reports.
            stats = compute_summary_stats(ages, salaries)
        submit_table("summary_report", store_summary, store["summary_report"], stats)

    return {name: future.result() for name, future in futures.items()}


def _build_table_inventory(
    store: Store, stored_tables: dict[str, DataFrame]
) -> DataFrame:
    """Count the rows and key violations of all stored tables in a single aggregation."""
    names = store.folder.spark.range(1, numPartitions=1).select(
        explode(lit(list(stored_tables))).alias("table_name")
    )
    row_markers = {
        name: table.selectExpr("1 AS stored_row")
        for name, table in stored_tables.items()
    }
    violations = {
        name: store[name].read(KEY_VIOLATIONS).select("row_count")
        for name in KEYED_TABLES
    }
    bad_key_rows = when(
        col("table_name").isin(*KEYED_TABLES), expr("coalesce(sum(row_count), 0)")
    )
    return (
        union_by_name(
            [
                names,
                union_with_labels(row_markers, "table_name"),
                union_with_labels(violations, "table_name"),
            ]
        )
        .groupBy("table_name")
        .agg(count("stored_row").alias("row_count"), bad_key_rows.alias("bad_key_rows"))
        .orderBy("table_name")
    )
