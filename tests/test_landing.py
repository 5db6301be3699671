"""Tests for landing catalog snapshots from file and JDBC sources."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfsync.plans.archive import holdings_reconciliation
from shelfsync.plans.feeds import add_feed, delete_feed
from shelfsync.plans.history import loss_episodes
from shelfsync.plans.landing import catalog_landing, latest_snapshot, quarantine
from shelfsync.sources.catalog import open_catalog
from shelfsync.sources.database import CIRCULATION_LAYOUT, Database, SourceTable
from shelfsync.sources.schemas import CATALOG_TABLES, SCHEMAS, SchemaError
from shelfsync.storage.paths import SharedPath
from shelfsync.streaming.history_landing import stream_history_landing
from shelfsync.streaming.job import read_inbox
from tests.support import (
    RECENT_TIMESTAMP,
    OLD_TIMESTAMP,
    make_arrow_table,
    assert_matches_spec,
    assert_same_rows,
    query_duckdb,
    event,
    make_item,
    records,
    collect_sorted_tuples,
    write_catalog,
)


def test_snapshot_rows_and_feeds_match_source(spark, awkward, tmp_path):
    catalog_landing(spark, awkward, output_dir=tmp_path)
    snapshot = latest_snapshot(spark, tmp_path)
    assert_matches_spec(add_feed(spark, snapshot), "add_feed", awkward)
    assert_matches_spec(delete_feed(spark, snapshot), "delete_feed", awkward)
    valid_rows = query_duckdb(
        awkward,
        "FROM item_history WHERE item_id IS NOT NULL AND changed_at IS NOT NULL",
    )
    assert_same_rows(records(open_catalog(spark, snapshot)["item_history"]), valid_rows)


def test_feeds_prune_old_history_partitions_in_snapshot(spark, tmp_path):
    item = make_item(1)
    source = write_catalog(
        tmp_path / "catalog",
        bibs=[(1,)],
        control_numbers=[(1, "(OCoLC)1")],
        item_records=[item],
        item_history=[
            event(item["item_id"], 1, 7, OLD_TIMESTAMP),
            event(item["item_id"], 7, 1, RECENT_TIMESTAMP),
        ],
    )
    catalog_landing(spark, source, output_dir=tmp_path / "landed")
    (old_file,) = (tmp_path / "landed").rglob("change_month=2024-06-01/*.parquet")
    # Corrupt the file on purpose so that the job fails if it is opened at all.
    old_file.write_bytes(b"not a Parquet file")
    assert add_feed(spark, latest_snapshot(spark, tmp_path / "landed")).count() == 1


def test_only_successful_landing_replaces_snapshot(spark, tmp_path):
    def land_items(name, items):
        source = write_catalog(tmp_path / name, item_records=items)
        catalog_landing(spark, source, output_dir=tmp_path / "landed")
        return source

    land_items("first", [make_item(1)])
    source = land_items(
        "second",
        [make_item(2), make_item(None, branch_id=None), make_item(3, branch_id=None)],
    )
    invalid_table = make_arrow_table("item_records", [make_item(4)]).drop_columns(
        "is_ill"
    )
    pq.write_table(invalid_table, Path(source) / "item_records.parquet")
    with pytest.raises(SchemaError, match="is_ill is missing"):
        catalog_landing(spark, source, output_dir=tmp_path / "landed")

    snapshot = latest_snapshot(spark, tmp_path / "landed")
    for name in CATALOG_TABLES:
        assert open_catalog(spark, snapshot)[name].schema == SCHEMAS[name]
    assert collect_sorted_tuples(
        open_catalog(spark, snapshot)["item_records"], "bib_id"
    ) == [(2,)]
    rejected_df = quarantine(spark, snapshot, "item_records")
    assert collect_sorted_tuples(rejected_df, "bib_id", "reject_reason") == [
        (None, "null_bib_id"),
        (3, "null_branch_id"),
    ]


def test_landing_does_not_rename_tables_after_write(spark, awkward, monkeypatch):
    monkeypatch.delattr(SharedPath, "rename")
    assert_matches_spec(catalog_landing(spark, awkward), "catalog_landing", awkward)


def test_missing_required_column_fails_job_before_write(spark, tmp_path):
    source = write_catalog(tmp_path / "catalog", control_numbers=[(1, "(OCoLC)1")])
    invalid_table = make_arrow_table("item_records", [make_item(1)]).drop_columns(
        "is_ill"
    )
    pq.write_table(invalid_table, Path(source) / "item_records.parquet")
    with pytest.raises(SchemaError, match="is_ill is missing"):
        add_feed(spark, source)
    with pytest.raises(SchemaError, match="is_ill is missing"):
        holdings_reconciliation(spark, source, output_dir=tmp_path / "corrections")
    assert not (tmp_path / "corrections").exists()


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    invalid_table = make_arrow_table(
        "item_history", [event(1, 1, 7, OLD_TIMESTAMP)]
    ).drop_columns("history_id")
    pq.write_table(invalid_table, tmp_path / "a 100% [odd] name.parquet")
    with pytest.raises(SchemaError, match="history_id is missing"):
        read_inbox(spark, tmp_path, "item_history")


def test_catalog_reads_partition_columns(spark, awkward, tmp_path):
    archive_df = open_catalog(spark, awkward)["feed_archive"]
    archive_df.write.parquet(
        str(tmp_path / "feed_archive.parquet"), partitionBy="run_date"
    )
    assert collect_sorted_tuples(
        open_catalog(spark, tmp_path)["feed_archive"]
    ) == collect_sorted_tuples(archive_df)


def test_schema_validation_accepts_other_integer_widths_but_rejects_other_types(
    spark, awkward
):
    catalog = open_catalog(spark, awkward)
    items_df = catalog["item_records"]

    def read_with_cast(column, data_type):
        cast_df = items_df.withColumn(column, items_df[column].cast(data_type))
        return catalog.with_tables(item_records=cast_df)["item_records"]

    read_with_cast("item_status", "smallint")
    with pytest.raises(
        SchemaError, match="record_status_at is timestamp, not timestamp_ntz"
    ):
        read_with_cast("record_status_at", "timestamp")


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Load a catalog into in-memory Derby in Spark's JVM, using the circulation system's schema."""
    tmp_dir = tmp_path_factory.mktemp("database")
    spark._jvm.System.setProperty("derby.stream.error.file", str(tmp_dir / "derby.log"))
    items = [
        make_item(1, first_available_at=RECENT_TIMESTAMP),
        make_item(2),
        make_item(3, item_status=7),
        make_item(None),
    ]
    source = write_catalog(
        tmp_dir,
        bibs=[(1,), (2,), (3,)],
        control_numbers=[(bib_id, f"(OCoLC){bib_id}") for bib_id in (1, 2, 3, None)],
        item_records=items,
        item_history=[event(items[1]["item_id"], 7, 1, RECENT_TIMESTAMP)],
    )
    url = "jdbc:derby:memory:catalog"
    catalog = open_catalog(spark, source)
    for name, table in CIRCULATION_LAYOUT.items():
        df = (
            catalog[name]
            .select(*table.columns)
            .toDF(*map(str.upper, table.columns.values()))
        )
        df.write.jdbc(f"{url};create=true", f"library.{table.name}")
    return Database(url, schema="library", layout=CIRCULATION_LAYOUT, connections=2)


def test_feeds_read_directly_from_database(spark, database):
    assert collect_sorted_tuples(add_feed(spark, database), "feed_number") == [
        ("(OCoLC)1",),
        ("(OCoLC)2",),
    ]
    assert collect_sorted_tuples(delete_feed(spark, database), "feed_number") == [
        ("(OCoLC)3",)
    ]


def test_partitioned_jdbc_read_preserves_null_keys(spark, database):
    assert database.read(spark, "control_numbers").rdd.getNumPartitions() == 2
    row_counts = collect_sorted_tuples(catalog_landing(spark, database))
    assert ("control_numbers", 4, 3, 1) in row_counts and (
        "item_statuses",
        0,
        0,
        0,
    ) in row_counts


def test_history_jobs_reject_circulation_layout_and_its_snapshots(
    spark, database, tmp_path
):
    catalog_landing(spark, database, output_dir=tmp_path)
    snapshot = latest_snapshot(spark, tmp_path)
    assert collect_sorted_tuples(add_feed(spark, snapshot)) == collect_sorted_tuples(
        add_feed(spark, database)
    )
    for source in (database, snapshot):
        for job in (loss_episodes, stream_history_landing):
            with pytest.raises(SchemaError, match="history_id is missing"):
                job(spark, source)


def test_schema_error_names_missing_database_column(spark, database):
    layout = {"bibs": SourceTable("BibliographicRecords", {"bib_id": "Absent"})}
    with pytest.raises(SchemaError, match="lacks Absent"):
        Database(database.url, schema="library", layout=layout).read(spark, "bibs")


def test_database_repr_hides_credentials():
    # The password is a dummy value.
    assert "made-up" not in repr(
        Database("jdbc:x;password=made-up", {"password": "made-up"})
    )
