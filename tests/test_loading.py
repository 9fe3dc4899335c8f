"""Test text file I/O and the file load jobs. All export lines, including the corrupted ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from crewledger.jobs import JOBS
from crewledger.plans.statements import statement_append_load, statement_file_load
from crewledger.session import temporary_settings
from crewledger.sources.delimited import LOAD_COUNTS, REJECTS
from crewledger.sources.extracts import SCHEMAS
from crewledger.sources.folders import Folder
from crewledger.sources.store import Store
from crewledger.sources.text_files import (
    list_text_files,
    add_line_numbers,
    scan_text,
    write_text_files,
)
from tests.datasets import HEADER, make_statement_line
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    stop_at_commit,
    write_extracts,
)


def read_lines(spark, folder):
    paths = [str(folder)]
    return add_line_numbers(spark, scan_text(spark, paths), paths).select(
        "file_name", "line_no", "raw_line"
    )


def test_lines_round_trip_through_part_files(spark, tmp_path):
    file_names = ["plain.txt", "a b+c%2F=é.txt", "../up/*[x]", "_hidden", "", "я" * 300]
    texts = ["", "\r", "a\rb", ' "q"\t\\N ', "😀\0"]
    lines = [
        (file_name, line_no, texts[line_no % 5])
        for file_name in file_names
        for line_no in (*range(1, 12), 13, 16, 90)
    ]
    write_text_files(
        create_df(spark, lines[::-1], SCHEMAS["statement_lines"]),
        str(tmp_path / "out"),
        lines_per_part=4,
    )
    assert_same_rows(read_lines(spark, tmp_path / "out"), lines)
    assert list(list_text_files(Folder(spark, str(tmp_path / "out")))) == sorted(
        file_names
    )


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    texts = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 3001)]
    (tmp_path / "big +%.txt").write_text("\n".join(texts) + "\n")
    (tmp_path / "packed.txt.gz").write_bytes(
        gzip.compress(b"one\r\nlast without line feed")
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert (
            scan_text(spark, [str(tmp_path)]).select("_split").distinct().count() > 10
        )
        lines_df = read_lines(spark, tmp_path)
    expected = [("big +%.txt", line_no, text) for line_no, text in enumerate(texts, 1)]
    assert_same_rows(
        lines_df,
        [
            *expected,
            ("packed.txt.gz", 1, "one\r"),
            ("packed.txt.gz", 2, "last without line feed"),
        ],
    )


def test_file_load_reads_export_directory(spark, empty, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    first_file_lines = [
        HEADER,
        make_statement_line(1, 10, key_second_01="", sql_statement=r'say "a\tb"\n\\N'),
        make_statement_line(1, 20),
        make_statement_line(2, 20, chapter="IV"),
    ]
    (export_dir / "1.txt").write_bytes("\r\n".join(first_file_lines).encode() + b"\r\n")
    # The line with keys 2 and 20 is accepted because both earlier lines using those keys were rejected.
    (export_dir / "2.txt").write_text(
        "\n".join([HEADER, make_statement_line(2, 20), make_statement_line(3, "+010")])
    )
    loaded_df = statement_file_load(
        spark, empty, tmp_path / "out", export_dir=export_dir
    )
    common_fields = ("Primer", 3, "SELECT", "sheet", datetime(2024, 1, 1, 10))
    assert_same_rows(
        loaded_df,
        [
            (1, "", None, 10, 'say "a\tb"\n\\N', *common_fields),
            (2, "tag", None, 20, "SELECT 1;", *common_fields),
        ],
    )
    table = Store(spark, tmp_path / "out")["statement_file_load"]
    assert_same_rows(
        table.read(REJECTS).drop("raw_line"),
        [
            ("1.txt", 3, "duplicate_primary"),
            ("1.txt", 4, "bad_type"),
            ("2.txt", 3, "duplicate_unique"),
        ],
    )
    assert_same_rows(
        table.read(LOAD_COUNTS), [("1.txt", 3, 1, 1, 1), ("2.txt", 2, 1, 1, 0)]
    )


def test_existing_rows_take_precedence_over_new_file_that_sorts_earlier(
    spark, empty, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "b.txt").write_text("\n".join([HEADER, make_statement_line(1, 1)]))
    statement_append_load(spark, empty, tmp_path / "out", export_dir, runs=1)
    (export_dir / "a[1].txt").write_text(
        "\n".join([HEADER, make_statement_line(1, 2), make_statement_line(2, 2)])
    )
    load_counts_df = statement_append_load(
        spark, empty, tmp_path / "out", export_dir, runs=1
    )
    assert_same_rows(load_counts_df, [("a[1].txt", 2, 1, 1, 0), ("b.txt", 1, 1, 0, 0)])


def test_append_load_recovers_from_crash_and_is_idempotent(spark, awkward, tmp_path):
    with stop_at_commit("statement_append_load", number=2), pytest.raises(Stopped):
        statement_append_load(spark, awkward, tmp_path)
    table = Store(spark, tmp_path)["statement_append_load"]
    (first_run_path,) = table.paths()
    for _ in range(2):
        assert_matches_sql(
            statement_append_load(spark, awkward, tmp_path),
            awkward,
            "statement_append_load",
        )
    assert len(table.paths()) == 2 and table.paths()[0] == first_run_path
    assert_matches_sql(table.read(), awkward, "statement_file_load")
    assert_matches_sql(table.read(REJECTS), awkward, "statement_load_rejects")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("statement_file_load", "statement_file_load"),
        ("statement_append_load", "statement_append_load"),
        ("stream_statement_ingest", "statement_staging"),
    ],
)
def test_rejects_preserve_long_file_names_and_original_line_numbers(
    spark, tmp_path, job, table
):
    file_name = "выгрузка_операторов_за_январь_месяц" * 20
    lines = [
        (file_name, 1, HEADER),
        (file_name, 2, make_statement_line(1, 1)),
        (file_name, 9, "broken"),
    ]
    JOBS[job](
        spark,
        write_extracts(tmp_path / "in", {"statement_lines": lines}),
        tmp_path / "out",
    )
    assert_same_rows(
        Store(spark, tmp_path / "out")[table].read(REJECTS),
        [(file_name, 9, "broken", "field_count")],
    )
