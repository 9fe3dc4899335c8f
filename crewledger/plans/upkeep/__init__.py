"""Table maintenance jobs: primary key loads, change merges, audit trails, data repair and erasure."""

from crewledger.plans.upkeep.audit_trail import salary_audit_trail
from crewledger.plans.upkeep.corrections import (
    salary_changes_merge,
    snapshot_incremental_refresh,
)
from crewledger.plans.upkeep.erasure import leaver_record_erasure
from crewledger.plans.upkeep.keyed_load import keyed_source_load
from crewledger.plans.upkeep.repair import salary_history_repair

__all__ = [
    "keyed_source_load",
    "leaver_record_erasure",
    "salary_audit_trail",
    "salary_changes_merge",
    "salary_history_repair",
    "snapshot_incremental_refresh",
]
