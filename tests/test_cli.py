"""Tests for the command-line interface."""

import json
from datetime import datetime

import pytest

from shelfsync.cli import (
    COULD_NOT_START,
    PARTLY_FAILED,
    SUCCEEDED,
    build_parser,
    execute,
    main,
)
from shelfsync.jobs import discover_jobs
from shelfsync.storage.tables import read_table
from tests.support import (
    RECENT_TIMESTAMP,
    entry,
    event,
    make_item,
    collect_sorted_tuples,
    write_catalog,
)


@pytest.fixture
def shelfsync(spark, tmp_path):
    source = write_catalog(
        tmp_path / "catalog",
        bibs=[(1,), (2,)],
        control_numbers=[(1, "(OCoLC)1"), (2, "(OCoLC)2")],
        item_records=[
            make_item(1, first_available_at=RECENT_TIMESTAMP),
            make_item(2, item_status=13),
        ],
        item_history=[event(1, 1, 7, datetime(2025, 6, 1))],
        library_settings=[entry(1, "101"), entry(2, "not a number")],
    )

    def run_cli(command_line: str) -> int:
        return execute(
            spark,
            build_parser().parse_args([*command_line.split(), "--source", source]),
        )

    return run_cli


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == SUCCEEDED
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_sync_exit_code_reflects_outcome(shelfsync, tmp_path, caplog):
    sync_cmd = f"sync --output {tmp_path}/out --run-date 2025-03-12"
    assert shelfsync(f"{sync_cmd} --settings {tmp_path}/absent.json") == COULD_NOT_START
    (tmp_path / "faulty.sql").write_text("SELECT no_such_column FROM bibs")
    assert shelfsync(f"{sync_cmd} --add-query {tmp_path}/absent.sql") == COULD_NOT_START
    assert (
        shelfsync(f"{sync_cmd} --tenant 101 --add-query {tmp_path}/faulty.sql")
        == PARTLY_FAILED
    )
    assert shelfsync(f"{sync_cmd} --tenant 101 --receiver {tmp_path}/far") == SUCCEEDED
    assert len(list((tmp_path / "far" / "in" / "101").iterdir())) == 1
    assert shelfsync(sync_cmd) == PARTLY_FAILED
    assert "Entry 2, ADD" in caplog.text and "made-up" not in caplog.text


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("add_feed --run-date 2025-03-13", 1),
        ("add_feed --run-date 2025-03-14", 0),
        ("add_feed --since 2020-01-01", 2),
        ("add_feed --since 2020-01-01 --tenant-id 102", 0),
        ("stream_unrecovered_losses --run-date 2025-06-30", 0),
        ("stream_unrecovered_losses --run-date 2026-01-01", 1),
        ("recovery_likelihood --run-date 2025-09-01", 1),
        ("holdings_as_of --run-date 2026-01-01", 2),
        ("add_volume_forecast --run-date 2024-06-01", 0),
        ("lookback_sweep --lookbacks 1 2", 6),
        ("delete_feed --policy {folder}/policy.json", 1),
    ],
)
def test_job_kwargs_are_exposed_as_cli_options(spark, shelfsync, tmp_path, line, rows):
    (tmp_path / "policy.json").write_text(json.dumps({"terminal": [13]}))
    assert (
        shelfsync(f"run {line.format(folder=tmp_path)} --save {tmp_path}/result")
        == SUCCEEDED
    )
    assert len(collect_sorted_tuples(read_table(spark, tmp_path / "result"))) == rows


def test_initial_sync_with_output_dir_requires_tenant(shelfsync, tmp_path):
    assert (
        shelfsync(f"run initial_library_sync --output-dir {tmp_path}/out")
        == COULD_NOT_START
    )
    assert not (tmp_path / "out").exists()
