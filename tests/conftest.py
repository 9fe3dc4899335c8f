from __future__ import annotations

import pytest

from crewledger.session import (
    BROADCAST_ROWS_KEY,
    SLICE_ROWS_KEY,
    build_session,
    temporary_settings,
)
from tests.datasets import make_edge_case_company, make_small_company
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Force the large-scale code paths on small inputs: disable broadcast joins and salt every hot key."""
    overrides = {
        BROADCAST_ROWS_KEY: "0",
        SLICE_ROWS_KEY: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("small"), make_small_company())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("awkward"), make_edge_case_company())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})
