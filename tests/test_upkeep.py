"""Tests for the keyed load, audit trail, erasure and back pay, covering hand-computed results and reruns.

All people and amounts are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from crewledger.plans import pay, upkeep
from crewledger.plans.upkeep.audit_trail import get_history_as_of
from crewledger.plans.upkeep.keyed_load import (
    QUARANTINE,
    build_table_spec,
    load_with_quarantine,
)
from crewledger.sources.store import Store
from tests.datasets import make_edge_case_company
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    day,
    stop_at_commit,
    write_extracts,
)

JANUARY = datetime(2025, 1, 5)
FEBRUARY = datetime(2025, 2, 5)

RETENTION_TABLES = {
    "employees": [
        (1, None, "Ada", "Ames", "F", "2000-01-01"),
        (2, None, "Ben", "Bell", "M", "2000-01-01"),
        (3, None, "Cy", "Cole", "M", "2000-01-01"),  # no history rows
        (4, None, "Di", "Dunn", "F", "2015-01-01"),  # rehired
    ],
    "dept_emp": [
        (1, "d001", "2000-01-01", "2014-12-31"),
        (2, "d001", "2000-01-01", "2015-01-01"),
    ],
    "dept_manager": [
        (1, "d001", None, "2010-01-01"),
        (4, "d001", "2000-01-01", "2001-01-01"),
    ],
    "salaries": [(1, 5, "2000-01-01", "2001-01-01")] * 2
    + [(5, 5, "2000-01-01", None), (6, 5, None, "2001-01-01")],
    "titles": [
        (5, "Clerk", "2000-01-01", "2001-01-01"),
        (7, "Clerk", "2016-01-01", "2001-01-01"),
    ],
}
EXPECTED_ERASURE_REPORT = [
    (1, True, 5, 0),
    (2, False, 2, 2),
    (3, False, 1, 1),
    (4, False, 2, 2),
    (5, False, 2, 2),
    (6, True, 1, 0),
    (7, False, 1, 1),
]


def read_emp_nos_from_files(folder):
    return {
        emp_no
        for path in folder.rglob("*.parquet")
        for emp_no in pq.read_table(path)["emp_no"].to_pylist()
    }


def test_keyed_load_reports_every_row_and_overwrites_previous_load(
    spark, small, tmp_path
):
    salaries = [
        ("repeated_key", (1, 90, day("2020-01-01"), None)),
        ("repeated_key", (1, None, day("2020-01-01"), day("2021-01-01"))),
        ("loaded", (1, 10, day("2020-01-01"), day("2021-01-01"))),
        ("repeated_key", (1, 10, day("2020-01-01"), day("2021-01-01"))),
        ("loaded", (1, 20, day("2022-01-01"), day("2019-01-01"))),
        ("null_key", (1, 30, None, day("open"))),
    ]
    with stop_at_commit("titles"), pytest.raises(Stopped):
        upkeep.keyed_source_load(spark, small, tmp_path / "out")
    source = write_extracts(tmp_path / "in", {"salaries": [row for _, row in salaries]})
    assert_same_rows(
        upkeep.keyed_source_load(spark, source, tmp_path / "out"),
        [
            ("salaries", outcome, emp_no, None, None, *rest)
            for outcome, (emp_no, *rest) in salaries
        ],
    )
    table = Store(spark, tmp_path / "out")["salaries"]
    load_with_quarantine(table, table.read(), build_table_spec("salaries"))
    assert (table.read().count(), table.read(QUARANTINE).count()) == (2, 0)


def test_audit_trail_inserts_late_arriving_change_in_order(spark, tmp_path):
    start, end = day("2020-01-01"), day("open")
    salaries = [(1, 10, start, end), (1, 10, start, end), (1, 15, None, end)]
    pay_raise = (7, 1, 30, start, end, False, FEBRUARY)
    deletion = (8, 1, None, start, None, True, FEBRUARY)
    late_change = (9, 1, 20, start, None, False, JANUARY)
    for run, feed in enumerate(
        [[deletion, pay_raise, pay_raise], [late_change, pay_raise], [late_change]]
    ):
        source = write_extracts(
            tmp_path / str(run), {"salaries": salaries, "salary_changes": feed}
        )
        audit_trail_df = upkeep.salary_audit_trail(spark, source, tmp_path / "out")
    assert_same_rows(
        audit_trail_df,
        [
            (1, 10, start, end, None, None, 9, JANUARY),
            (1, 10, start, end, None, None, 9, JANUARY),
            (1, 20, start, None, 9, JANUARY, 7, FEBRUARY),
            (1, 30, start, end, 7, FEBRUARY, 8, FEBRUARY),
            (1, 15, None, end, None, None, None, None),
        ],
    )
    assert len(Store(spark, tmp_path / "out")["salary_audit_trail"].paths()) == 3


def test_incremental_audit_trail_reproduces_past_states_after_crash(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("crewledger.sources.store._MOST_UPSERTS", 1)
    tables = make_edge_case_company()
    changes = random.Random(2).sample(
        tables["salary_changes"], len(tables["salary_changes"])
    )
    feeds = [
        write_extracts(
            tmp_path / str(batch), tables | {"salary_changes": changes[batch::3]}
        )
        for batch in range(3)
    ]
    with stop_at_commit("salary_audit_trail", number=2, after=True), pytest.raises(
        Stopped
    ):
        upkeep.salary_audit_trail(spark, feeds[0], tmp_path / "out")
    for source in feeds:
        audit_trail_df = upkeep.salary_audit_trail(spark, source, tmp_path / "out")
    assert_matches_sql(audit_trail_df, awkward, "salary_audit_trail")

    as_of = datetime(2025, 2, 1)
    as_of_source = write_extracts(
        tmp_path / "past",
        tables | {"salary_changes": [c for c in changes if c[-1] <= as_of]},
    )
    assert_matches_sql(
        get_history_as_of(audit_trail_df, as_of), as_of_source, "salary_changes_merge"
    )


@pytest.mark.parametrize(
    "commit, after", [(1, False), (1, True), (2, False), (2, True)]
)
def test_erasure_leaves_no_expired_rows_on_disk_even_after_crash(
    spark, tmp_path, commit, after
):
    source = write_extracts(tmp_path / "in", RETENTION_TABLES)
    output = tmp_path / "out"
    with stop_at_commit("dept_emp", commit, after), pytest.raises(Stopped):
        upkeep.leaver_record_erasure(spark, source, output)
    assert read_emp_nos_from_files(output) == {2, 3, 4}
    assert_same_rows(
        upkeep.leaver_record_erasure(spark, source, output), EXPECTED_ERASURE_REPORT
    )
    assert read_emp_nos_from_files(output) == {2, 3, 4, 5, 7}


def test_erasure_rerun_logs_superseded_versions_from_earlier_runs(
    spark, tmp_path, caplog
):
    source = write_extracts(tmp_path / "in", RETENTION_TABLES)
    output = tmp_path / "out"
    upkeep.leaver_record_erasure(spark, source, output, cut_off=date(2002, 1, 1))
    assert "may hold erased rows" not in caplog.text
    assert_same_rows(
        upkeep.leaver_record_erasure(spark, source, output), EXPECTED_ERASURE_REPORT
    )
    (superseded_path,) = Store(spark, output)["salaries"].unused_paths()
    assert superseded_path in caplog.text


def test_back_pay_by_year(spark, tmp_path):
    salaries = [
        *[(1, 36_500, "2023-12-22", "open")] * 2,
        (1, 365, "2024-12-01", "2024-12-11"),
        (2, 1000, "2024-01-01", "2024-01-02"),
        (3, 730, "2024-01-01", "2024-01-02"),
        (4, 1, "2024-01-01", "2024-01-02"),
    ]
    changes = [
        (1, 1, 73_000, "2023-12-22", "open", False, FEBRUARY),
        (
            2,
            1,
            5,
            "2023-12-22",
            "open",
            False,
            JANUARY,
        ),  # superseded by change 1, which was entered later
        (3, 2, None, "2024-01-01", None, True, JANUARY),
        (
            4,
            3,
            365,
            "2024-01-01",
            "2024-01-03",
            False,
            JANUARY,
        ),  # total earnings are unchanged
        (
            5,
            4,
            2,
            "2024-01-01",
            "2024-01-02",
            False,
            JANUARY,
        ),  # differs by less than half a cent
        (
            6,
            5,
            9000,
            "2025-01-01",
            "open",
            False,
            JANUARY,
        ),  # falls in a year that is not yet closed
        (7, 6, 9000, "2024-01-01", None, False, JANUARY),  # null end date
    ]
    expected = [
        (1, 2023, "1000", "2000", "1000"),
        (1, 2024, "36610", "73210", "36600"),
        (2, 2024, "2.74", "0", "-2.74"),
        (4, 2024, "0", "0.01", "0"),
    ]
    result = pay.back_pay(
        spark,
        write_extracts(tmp_path, {"salaries": salaries, "salary_changes": changes}),
    )
    assert_same_rows(
        result,
        [(emp_no, year, *map(Decimal, amounts)) for emp_no, year, *amounts in expected],
    )
