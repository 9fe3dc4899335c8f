from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from crewledger import cli
from crewledger.jobs import JOBS


def test_job_parameters_become_typed_options():
    parser = cli.build_arg_parser()
    assert parser.parse_args(
        ["snapshot_as_of", "in", "--day", "2001-02-03"]
    ).day == date(2001, 2, 3)
    assert parser.parse_args(["top_earners_by_department", "in", "--top", "3"]).top == 3
    assert parser.parse_args(["latest_salary", "in", "--no-strict"]).strict is False
    assert all(name in parser.format_help() for name in JOBS)
    with pytest.raises(SystemExit):
        parser.parse_args(["no_such_job", "in"])


def test_main_prints_and_saves_job_output(spark, small, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(
        [
            "top_earners_by_department",
            small,
            "--top",
            "1",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert "Ada Ames" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "top")).count() == 4


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
