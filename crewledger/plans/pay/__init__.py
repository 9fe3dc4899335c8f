"""Pay analysis: salary distributions, changes over time, and robust or approximate statistics."""

from crewledger.plans.pay.arrears import back_pay
from crewledger.plans.pay.distribution import (
    active_vs_leaver_pay,
    gender_pay_gap_by_department,
    hire_cohort_stats,
    pay_bands_by_title,
    salary_cube,
    salary_histogram,
    salary_history_stats_by_year,
)
from crewledger.plans.pay.equity import (
    overdue_raises,
    pay_compression,
    pay_inequality_by_department,
)
from crewledger.plans.pay.raises import salary_raises, title_change_raises
from crewledger.plans.pay.ranking import (
    employee_pay_position,
    top_earners_by_department,
)
from crewledger.plans.pay.robust import clipped_salary_stats, pay_effects_median_polish
from crewledger.plans.pay.sketches import (
    approx_paid_headcount,
    approx_salary_median_rollup,
    approx_salary_quantiles,
)

__all__ = [
    "active_vs_leaver_pay",
    "approx_paid_headcount",
    "approx_salary_median_rollup",
    "approx_salary_quantiles",
    "back_pay",
    "clipped_salary_stats",
    "employee_pay_position",
    "gender_pay_gap_by_department",
    "hire_cohort_stats",
    "overdue_raises",
    "pay_bands_by_title",
    "pay_compression",
    "pay_effects_median_polish",
    "pay_inequality_by_department",
    "salary_cube",
    "salary_histogram",
    "salary_history_stats_by_year",
    "salary_raises",
    "title_change_raises",
    "top_earners_by_department",
]
