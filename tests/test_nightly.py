"""End-to-end tests for the nightly run, checking the output folder and the delivered files."""

import codecs
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfsync.nightly import RUN_RECORDS_FOLDER, SyncOptions, prepare_run, run_sync
from shelfsync.plans.sync import consortium_sync, initial_library_sync, sync_restart
from shelfsync.receiver import ADD, DELETE, FEED_HEADER, FILE_SUFFIXES, FileFormat
from shelfsync.sinks.delivery import Destination
from shelfsync.sources.catalog import open_catalog
from shelfsync.sources.schemas import SchemaError
from shelfsync.sources.settings import SettingsError
from tests.support import (
    RECENT_TIMESTAMP,
    entry,
    make_item,
    session_settings,
    collect_sorted_tuples,
    write_catalog,
)

TODAY = date(2025, 3, 12)
HEADER = codecs.BOM_UTF8 + FEED_HEADER.encode() + b"\r\n"
ADD_FILE_101 = f"9101.lib101.20250312.{FILE_SUFFIXES[ADD]}"
DELETE_FILE_101 = f"8101.lib101.20250312.{FILE_SUFFIXES[DELETE]}"
ADD_FILE_102 = f"9102.lib102.20250312.{FILE_SUFFIXES[ADD]}"
DELETE_FILE_102 = f"8102.lib102.20250312.{FILE_SUFFIXES[DELETE]}"
EXPECTED_FILES = {
    ADD_FILE_101: HEADER + b",(OCoLC)1000\r\n,(OCoLC)900\r\n",
    DELETE_FILE_101: HEADER + b",(OCoLC)5\r\n",
    ADD_FILE_102: HEADER + b",(OCoLC)900\r\n",
    DELETE_FILE_102: HEADER,
}
TABLES = {
    "bibs": [(1,), (2,), (3,)],
    "control_numbers": [(1, "(OCoLC)900"), (2, "(OCoLC)1000"), (3, "(OCoLC)5")],
    "item_records": [
        make_item(1, first_available_at=RECENT_TIMESTAMP),
        make_item(2, first_available_at=RECENT_TIMESTAMP),
        make_item(3, item_status=7),
        make_item(1, first_available_at=RECENT_TIMESTAMP, branch_id=1001),
        make_item(3, branch_id=1001),
    ],
    "library_settings": [entry(1, "101"), entry(2, "102")],
}


def read_output_files(folder: Path) -> dict[str, bytes]:
    """Read all files under a folder, including hidden files but excluding run records."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in files
        if RUN_RECORDS_FOLDER not in path.parts
    }


@pytest.fixture
def source(tmp_path):
    return write_catalog(tmp_path / "catalog", **TABLES)


@pytest.fixture
def output(tmp_path):
    folder = tmp_path / "out put 100%"
    folder.mkdir()
    return folder


def test_run_overwrites_own_files_and_delivers_ready_files_without_leaking_credentials(
    spark, source, output, tmp_path
):
    previous_day_files = {ADD_FILE_101.replace("0312", "0311"): b"another day's file"}
    for name, content in {
        **previous_day_files,
        ADD_FILE_101: 9 * EXPECTED_FILES[ADD_FILE_101],
    }.items():
        (output / name).write_bytes(content)

    options = SyncOptions(TODAY, destination=Destination(tmp_path / "far"))
    result = run_sync(spark, source, output, options)

    assert read_output_files(output) == EXPECTED_FILES | previous_day_files
    assert read_output_files(tmp_path / "far") == {
        f"in/101/{ADD_FILE_101}": EXPECTED_FILES[ADD_FILE_101],
        f"in/101/{DELETE_FILE_101}": EXPECTED_FILES[DELETE_FILE_101],
        f"in/102/{ADD_FILE_102}": EXPECTED_FILES[ADD_FILE_102],
    }
    assert result.failures() == []
    assert collect_sorted_tuples(result.report.select("run_ok").distinct()) == [(True,)]
    (run_record_dir,) = (output / RUN_RECORDS_FOLDER).iterdir()
    for table in ("manifest", "report", "deliveries"):
        stored_rows = pq.read_table(run_record_dir / table).to_pylist()
        assert stored_rows and "made-up" not in str(stored_rows)


def test_failures_are_reported_and_do_not_block_other_jobs(spark, output, tmp_path):
    settings = [
        entry(1, "101"),
        entry(2, "102"),
        entry(3, "x", delete_collection_id=None),
    ]
    source = write_catalog(
        tmp_path / "catalog", **TABLES | {"library_settings": settings}
    )
    (output / DELETE_FILE_101).mkdir()
    (tmp_path / "far" / "in").mkdir(parents=True)
    (tmp_path / "far" / "in" / "102").write_bytes(b"not a folder")
    destination = Destination(tmp_path / "far", pause_seconds=0)

    result = run_sync(
        spark, source, output, SyncOptions(TODAY, destination=destination)
    )

    assert collect_sorted_tuples(
        result.report, "entry_no", "operation", "outcome", "record_count", "run_ok"
    ) == [
        (1, "ADD", "exported", 2, False),
        (1, "DELETE", "failed", None, False),
        (2, "ADD", "exported", 1, False),
        (2, "DELETE", "exported", 0, False),
        (3, "ADD", "failed", None, False),
        (3, "DELETE", "skipped_collection", None, False),
    ]
    assert collect_sorted_tuples(
        result.deliveries, "entry_no", "status", "attempts", "record_count"
    ) == [
        (1, "delivered", 1, 2),
        (2, "failed", 2, None),
    ]
    assert collect_sorted_tuples(result.sent_lines()) == [
        (101, TODAY, "ADD", "9101", ",(OCoLC)1000"),
        (101, TODAY, "ADD", "9101", ",(OCoLC)900"),
    ]
    failed_jobs = [message.split(":")[0] for message in result.failures()]
    assert failed_jobs == ["Entry 1, DELETE", "Entry 2, ADD", "Entry 3, ADD"]
    assert read_output_files(output).keys() == EXPECTED_FILES.keys() - {DELETE_FILE_101}


def test_run_respects_settings_file_format_and_delivery_options(
    spark, source, output, tmp_path
):
    (tmp_path / "settings.json").write_text(json.dumps(entry(1, "102")))
    options = SyncOptions(
        TODAY,
        settings=tmp_path / "settings.json",
        file_format=FileFormat(byte_order_mark=False, line_end="\n"),
        delivery_enabled=False,
        destination=Destination(tmp_path / "far"),
    )
    result = run_sync(spark, source, output, options)
    assert read_output_files(output) == {
        ADD_FILE_102: f"{FEED_HEADER}\n,(OCoLC)900\n".encode(),
        DELETE_FILE_102: f"{FEED_HEADER}\n".encode(),
    }
    assert collect_sorted_tuples(
        result.manifest, "delivery", "destination_stem"
    ) == 2 * [("disabled", None)]
    assert not (tmp_path / "far").exists()


def test_invalid_config_fails_before_writing_files(spark, source, output, tmp_path):
    (tmp_path / "cut-off.json").write_text(json.dumps([entry(1, "101")])[:-1])
    catalog = open_catalog(spark, source)
    incomplete_catalog = catalog.with_tables(
        item_records=catalog["item_records"].drop("is_ill")
    )
    for tables, options, expected_error in [
        (catalog, {"settings": tmp_path / "absent.json"}, FileNotFoundError),
        (catalog, {"settings": tmp_path / "cut-off.json"}, SettingsError),
        (catalog, {"query_files": {"ADD": tmp_path / "absent.sql"}}, FileNotFoundError),
        (incomplete_catalog, {}, SchemaError),
    ]:
        with pytest.raises(expected_error):
            run_sync(spark, tables, output, SyncOptions(TODAY, **options))
    assert list(output.iterdir()) == []


def test_custom_query_overrides_only_its_own_operation(spark, source, output, tmp_path):
    query_path = tmp_path / "adds.sql"
    query_path.write_text(
        "SELECT NULL AS `L S N`, 'a,\"b\"\\r\\nc' AS text, :tenant_id AS text;"
    )
    result = run_sync(
        spark, source, output, SyncOptions(TODAY, query_files={"ADD": query_path})
    )
    expected_template = b'\xef\xbb\xbfL S N,text,text\r\n,a,"b"\r\nc,%d\r\n'
    assert read_output_files(output) == EXPECTED_FILES | {
        ADD_FILE_101: expected_template % 101,
        ADD_FILE_102: expected_template % 102,
    }
    assert collect_sorted_tuples(
        result.manifest.filter("operation = 'ADD'"), "record_count"
    ) == [(1,), (1,)]


def test_query_failure_skips_only_the_affected_tenant_file(spark, source, output):
    query_path = Path(source) / "adds.sql"
    query_path.write_text("SELECT int(if(:tenant_id = 101, 'no number', '7')) AS n")
    result = run_sync(
        spark, source, output, SyncOptions(TODAY, query_files={"ADD": query_path})
    )
    assert read_output_files(output).keys() == EXPECTED_FILES.keys() - {ADD_FILE_101}
    assert result.failures() == [
        "Entry 1, ADD: The query failed with CAST_INVALID_INPUT"
    ]


@pytest.mark.parametrize("sql", ["SELECT no_such_column FROM bibs", "SELEKT 1", ""])
def test_invalid_add_query_fails_only_add_jobs(spark, source, output, sql):
    query_path = Path(source) / "adds.sql"
    query_path.write_text(sql)
    result = run_sync(
        spark, source, output, SyncOptions(TODAY, query_files={"ADD": query_path})
    )
    assert read_output_files(output) == {
        name: EXPECTED_FILES[name] for name in (DELETE_FILE_101, DELETE_FILE_102)
    }
    delivery_statuses = collect_sorted_tuples(result.manifest, "operation", "delivery")
    assert delivery_statuses == [(DELETE, "empty"), (DELETE, "ready")]
    query_errors_df = result.report.filter("error LIKE 'The query is faulty: [%'")
    assert collect_sorted_tuples(query_errors_df, "operation", "outcome") == 2 * [
        (ADD, "failed")
    ]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT item_id FROM {own} WHERE parent_org_id = :tenant_id ORDER BY bib_id DESC, item_id",
        "SELECT item_id, parent_org_id AS tenant_id FROM {own} ORDER BY bib_id DESC, 1;",
        """WITH own AS (SELECT * FROM {own} WHERE parent_org_id = :tenant_id)
        SELECT item_id FROM own ORDER BY -bib_id, item_id LIMIT 5000""",
    ],
)
def test_output_preserves_query_order_with_unselected_sort_columns(
    spark, output, tmp_path, sql
):
    items = [make_item(i % 7, item_id=i, branch_id=1000 + i % 2) for i in range(3000)]
    source = write_catalog(tmp_path / "catalog", **TABLES | {"item_records": items})
    query_path = tmp_path / "adds.sql"
    query_path.write_text(
        sql.format(own="item_records JOIN organizations ON org_id = branch_id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_sync(
            spark, source, output, SyncOptions(TODAY, query_files={"ADD": query_path})
        )
    for name, first_id in {ADD_FILE_101: 0, ADD_FILE_102: 1}.items():
        expected_ids = sorted(range(first_id, 3000, 2), key=lambda i: (-(i % 7), i))
        assert (output / name).read_text("utf-8-sig").split() == [
            "item_id",
            *map(str, expected_ids),
        ]


def test_restart_completes_interrupted_run(spark, source, output):
    interrupted_run = prepare_run(spark, source, output, SyncOptions(TODAY))
    interrupted_run.write_files(interrupted_run.jobs.filter("entry_no = 2"))
    assert read_output_files(output).keys() == {ADD_FILE_102, DELETE_FILE_102}
    other_files = {
        ADD_FILE_101.replace("0312", "0311"): b"another day's file",
        ".0.unfinished": HEADER[:5],
    }
    for name, content in other_files.items():
        (output / name).write_bytes(content)

    fingerprints_df = sync_restart(spark, source, output_dir=output)

    assert read_output_files(output) == EXPECTED_FILES | other_files
    expected_sizes = sorted(
        (len(content) - len(HEADER),) for content in EXPECTED_FILES.values()
    )
    assert collect_sorted_tuples(fingerprints_df, "body_bytes") == expected_sizes


def test_initial_sync_exports_full_collection_for_one_tenant_only(
    spark, source, output
):
    (output / ADD_FILE_101).write_bytes(b"another library's file")
    assert (
        initial_library_sync(
            spark, source, tenant_key="0102", output_dir=output
        ).count()
        == 0
    )
    initial_library_sync(spark, source, tenant_key="102", output_dir=output)
    assert read_output_files(output) == {
        ADD_FILE_101: b"another library's file",
        ADD_FILE_102: HEADER + b",(OCoLC)5\r\n,(OCoLC)900\r\n",
        DELETE_FILE_102: HEADER,
    }


def test_reads_back_only_files_from_current_run(spark, source, output):
    (output / "kept").mkdir()
    for path in (output / "kept" / ADD_FILE_102, output / ADD_FILE_101):
        path.write_bytes(EXPECTED_FILES[ADD_FILE_101])
    lines_df = consortium_sync(spark, source, tenant_key="102", output_dir=output)
    assert collect_sorted_tuples(lines_df) == [
        (2, "ADD", 102, "9102.lib102.20250312", 1, ",(OCoLC)900")
    ]


def test_feed_order_is_preserved_across_write_partitions_and_input_splits(
    spark, tmp_path
):
    numbers = [f"(OCoLC){number}" for number in range(20_000)]
    source = write_catalog(
        tmp_path,
        item_records=[make_item(1, item_status=7)],
        control_numbers=[(1, number) for number in numbers],
        library_settings=[entry(1, "101")],
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "9001",
        "spark.sql.shuffle.partitions": "13",
    }
    with session_settings(spark, small_partition_conf):
        lines = collect_sorted_tuples(consortium_sync(spark, source), "line_no", "line")
    assert lines == [
        (line_no, f",{number}")
        for line_no, number in enumerate(sorted(numbers), start=1)
    ]


@pytest.mark.parametrize(
    "options", [{"operations": []}, {"query_files": {"add": "adds.sql"}}]
)
def test_rejects_empty_or_unknown_operations(options):
    with pytest.raises(ValueError):
        SyncOptions(TODAY, **options)
