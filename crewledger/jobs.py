"""Job registry, and the reference SQL that defines each job's expected output."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from crewledger import models, streaming
from crewledger.plans import (
    batch,
    exports,
    pay,
    quality,
    records,
    reports,
    statements,
    timeline,
    upkeep,
)

JOB_MODULES = (
    batch,
    statements,
    records,
    reports,
    quality,
    exports,
    pay,
    timeline,
    upkeep,
    streaming,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_reference_sql(name: str) -> str:
    """Load a DuckDB query over the source tables from ``<name>.sql``, located next to the job's code.

    Reference queries favor clarity over performance, and the tests compare job output against them. A
    ``{{other}}`` placeholder in a file is expanded to the query in ``other.sql``.
    """
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )
