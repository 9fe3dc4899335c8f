"""The standard reports: age and salary statistics, and managers compared with their departments."""

from crewledger.plans.reports.hierarchy import reporting_chain
from crewledger.plans.reports.managers import (
    manager_roster,
    manager_salaries,
    manager_vs_department,
    non_manager_staff,
    staff_with_manager,
)
from crewledger.plans.reports.summaries import (
    age_at_hire_stats,
    salary_by_department,
    salary_stats,
    salary_stats_by_gender,
    summary_report,
)

__all__ = [
    "age_at_hire_stats",
    "manager_roster",
    "manager_salaries",
    "manager_vs_department",
    "non_manager_staff",
    "reporting_chain",
    "salary_by_department",
    "salary_stats",
    "salary_stats_by_gender",
    "staff_with_manager",
    "summary_report",
]
