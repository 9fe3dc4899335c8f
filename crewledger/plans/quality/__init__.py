"""Data quality checks for duplicate, missing or ambiguous source records that would distort the reports."""

from crewledger.plans.quality.census import table_census
from crewledger.plans.quality.coverage import (
    manager_coverage_gaps,
    payroll_coverage_gaps,
)
from crewledger.plans.quality.histories import (
    history_period_audit,
    latest_department_ties,
    salary_date_maxima,
)
from crewledger.plans.quality.keys import (
    duplicate_employees,
    orphan_references,
    source_key_violations,
)

__all__ = [
    "duplicate_employees",
    "history_period_audit",
    "latest_department_ties",
    "manager_coverage_gaps",
    "orphan_references",
    "payroll_coverage_gaps",
    "salary_date_maxima",
    "source_key_violations",
    "table_census",
]
