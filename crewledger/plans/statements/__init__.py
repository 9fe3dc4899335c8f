"""Jobs that parse, validate and load the statement catalogue's export files."""

from crewledger.plans.statements.loading import (
    statement_append_load,
    statement_column_violations,
    statement_file_load,
    statement_load_rejects,
    statement_parse,
)

__all__ = [
    "statement_append_load",
    "statement_column_violations",
    "statement_file_load",
    "statement_load_rejects",
    "statement_parse",
]
