"""Distribute the package to executors for operators that run Python code in tasks."""

from __future__ import annotations

import io
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import SparkSession

from crewledger.sources.scratch import get_application_folder

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later. Runs once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).resolve().parent
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    sc.addPyFile(
        get_application_folder(spark)
        .mark(f"code-{uuid4().hex}.zip", zip_buffer.getvalue())
        .absolute()
    )
    _shipped_app_ids.add(sc.applicationId)
