"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from reelrank import cli
from reelrank.sources.store import Store
from tests.support.compare import rows


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses the JSON lines it prints."""

    def run_command(*args: object) -> list[dict]:
        cli.main([str(arg) for arg in args])
        stdout_lines = capsys.readouterr().out.splitlines()
        return [json.loads(line) for line in stdout_lines if line.startswith("{")]

    return run_command


def test_every_job_is_listed_with_a_summary(capsys):
    cli.main(["jobs"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"recommend", "stream_live_service"} <= summaries.keys()
    assert all(summary.endswith(".") for summary in summaries.values())


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert [name for name in cli.discover_jobs() if f"| `{name}` |" not in docs] == []


def test_run_accepts_options_and_writes_result(run, pocket, tmp_path):
    store = Store(pocket.spark, str(tmp_path / "store"))
    parquet_path = str(tmp_path / "plain")
    options = [
        "--option",
        "result_size=1",
        "--output",
        store.root,
        "--parquet",
        parquet_path,
    ]
    run("run", "recommend_fixed_pool", pocket.folder, *options)
    stored_rows = rows(store.read("recommend_fixed_pool"))
    assert len(stored_rows) == 4 and stored_rows == rows(
        pocket.spark.read.parquet(parquet_path)
    )
    assert run("show", store.root)[0]["tables"] == ["recommend_fixed_pool"]


def test_usage_errors_exit_with_clear_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("run", "recommend", tmp_path, "--option", "speed=11")
    with pytest.raises(SystemExit):
        run("ask", tmp_path, "anything")
    stderr = capsys.readouterr().err
    assert "no option speed" in stderr and "no catalog is stored" in stderr
