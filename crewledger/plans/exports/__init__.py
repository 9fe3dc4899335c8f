"""Full-table exports: deduplicated, sorted, renamed or formatted for downstream systems."""

from crewledger.plans.exports.listings import (
    captioned_gender_extract,
    distinct_salary_rows,
    salary_middle_rows,
    sorted_salary_export,
    sql_formatted_salaries,
)

__all__ = [
    "captioned_gender_extract",
    "distinct_salary_rows",
    "salary_middle_rows",
    "sorted_salary_export",
    "sql_formatted_salaries",
]
