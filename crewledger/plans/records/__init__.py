"""The latest record of each history table, and the denormalized employee snapshot built from them."""

from crewledger.plans.records.latest import (
    latest_department,
    latest_manager,
    latest_salary,
)
from crewledger.plans.records.snapshot import (
    age_at_hire,
    employee_snapshot,
    employee_snapshot_with_titles,
)

__all__ = [
    "age_at_hire",
    "employee_snapshot",
    "employee_snapshot_with_titles",
    "latest_department",
    "latest_manager",
    "latest_salary",
]
