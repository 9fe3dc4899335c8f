"""Tables and reports maintained incrementally with Structured Streaming.

Each ``start_...`` function takes any streaming DataFrame, resumes from its checkpoint, and returns the running query.
Each job replays a source table through one of them and returns the result once all available data is processed.
No stream uses a watermark, so late data is never dropped.
"""

from crewledger.streaming.change_feed import (
    stream_daily_change_volume,
    stream_pay_change_alerts,
    stream_salary_change_upsert,
)
from crewledger.streaming.salaries import (
    stream_latest_salary,
    stream_salary_by_department,
)
from crewledger.streaming.statements import stream_statement_ingest

__all__ = [
    "stream_daily_change_volume",
    "stream_latest_salary",
    "stream_pay_change_alerts",
    "stream_salary_by_department",
    "stream_salary_change_upsert",
    "stream_statement_ingest",
]
