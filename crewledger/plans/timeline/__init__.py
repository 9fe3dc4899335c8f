"""Historical workforce reports: point-in-time snapshots, headcount, movement and payroll cost."""

from crewledger.plans.timeline.as_of import (
    manager_vs_department_by_year,
    snapshot_as_of,
    snapshot_diff,
)
from crewledger.plans.timeline.careers import employee_timeline, title_change_rates
from crewledger.plans.timeline.movement import (
    department_transfers,
    monthly_headcount,
    retention_curve,
    turnover_by_department,
)
from crewledger.plans.timeline.payroll import (
    paid_spells,
    payroll_bridge,
    salary_department_periods,
    yearly_payroll_cost,
)

__all__ = [
    "department_transfers",
    "employee_timeline",
    "manager_vs_department_by_year",
    "monthly_headcount",
    "paid_spells",
    "payroll_bridge",
    "retention_curve",
    "salary_department_periods",
    "snapshot_as_of",
    "snapshot_diff",
    "title_change_rates",
    "turnover_by_department",
    "yearly_payroll_cost",
]
