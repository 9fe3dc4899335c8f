"""Statistical models of pay and attrition, fitted on the full dataset using Spark aggregations or Spark ML."""

from crewledger.models.anomalies import pay_anomaly_scores
from crewledger.models.attrition import attrition_risk_model
from crewledger.models.expected_salary import expected_salary_model
from crewledger.models.forecast import payroll_forecast
from crewledger.models.gender_gap import adjusted_gender_gap
from crewledger.models.segments import workforce_segments

__all__ = [
    "adjusted_gender_gap",
    "attrition_risk_model",
    "expected_salary_model",
    "pay_anomaly_scores",
    "payroll_forecast",
    "workforce_segments",
]
