"""Tests for incremental loads into stored tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, hour, lit

from shelfsync.operators.changes import StoredItems
from shelfsync.operators.ledger import StoredLedger
from shelfsync.operators.sent_files import SentFileStore
from shelfsync.plans.archive import (
    archive_ingest,
    holdings_reconciliation,
    sent_ledger_upsert,
)
from shelfsync.plans.changes import item_changes_merge, next_day_feeds
from shelfsync.receiver import ADD, DELETE, FILE_SUFFIXES
from shelfsync.sources.catalog import open_catalog
from shelfsync.storage.paths import SharedPath
from tests.support import (
    assert_matches_spec,
    entry,
    collect_sorted_tuples,
    write_catalog,
)

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


def split_into_out_of_order_batches(catalog, table_name, is_newer):
    df = catalog[table_name]
    batches = [df.filter(is_newer), df.filter(~is_newer), df.filter(~is_newer)]
    return [catalog.with_tables(**{table_name: batch_df}) for batch_df in batches]


def test_ledger_upsert_is_idempotent_and_order_independent(spark, awkward, tmp_path):
    is_newer = col("run_date") >= date(2025, 3, 5)
    for batch in split_into_out_of_order_batches(
        open_catalog(spark, awkward), "feed_archive", is_newer
    ):
        ledger_df = sent_ledger_upsert(spark, batch, loads=1, ledger_dir=tmp_path)
    assert_matches_spec(ledger_df, "sent_ledger_upsert", awkward)


@pytest.mark.parametrize("job", [item_changes_merge, next_day_feeds])
def test_late_and_duplicate_changes_do_not_overwrite_newer_state(
    spark, awkward, tmp_path, job
):
    is_newer = hour("changed_at") >= 14
    for batch in split_into_out_of_order_batches(
        open_catalog(spark, awkward), "item_changes", is_newer
    ):
        result_df = job(spark, batch, state_dir=tmp_path)
    assert_matches_spec(result_df, job.__name__, awkward)


def test_update_interrupted_between_title_and_item_commits_can_be_retried(
    spark, awkward, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredItems, "commit", fail_commit)
        next_day_feeds(spark, awkward, state_dir=tmp_path)
    previous_items_df = (
        StoredItems(SharedPath(spark, tmp_path / "items")).read().drop("last_change_id")
    )
    assert_matches_spec(previous_items_df, "catalog_scan", awkward)
    retry_df = next_day_feeds(spark, awkward, state_dir=tmp_path)
    assert_matches_spec(retry_df, "next_day_feeds", awkward)


def test_reconciliation_is_empty_after_corrections_are_sent(spark, awkward, tmp_path):
    sent_ledger_upsert(spark, awkward, loads=1, ledger_dir=tmp_path)
    corrections_df = holdings_reconciliation(spark, awkward, ledger_dir=tmp_path)
    assert_matches_spec(corrections_df, "holdings_reconciliation", awkward)
    feed_line = concat(lit(","), "feed_number")
    archive_columns = {"run_date": lit(date(2025, 4, 1)), "feed_line": feed_line}
    StoredLedger(SharedPath(spark, tmp_path)).merge(
        corrections_df.withColumns(archive_columns)
    )
    assert holdings_reconciliation(spark, awkward, ledger_dir=tmp_path).count() == 0


def test_reingesting_date_overwrites_its_partition_in_all_tables(spark, tmp_path):
    def ingest(name, lines, **options):
        archive_rows = [(101, run_date, "ADD", "c", line) for run_date, line in lines]
        source = write_catalog(tmp_path / name, feed_archive=archive_rows)
        archive_ingest(spark, source, output_dir=tmp_path / "sent", **options)

    # The malformed lines are synthetic test data.
    monday_lines = [(MONDAY, ",(OCoLC)1"), (MONDAY, ",(OCoLC)01"), (MONDAY, ' ",(OC')]
    ingest("first", [*monday_lines, (TUESDAY, ",(OCoLC)2"), (TUESDAY, None)])
    ingest(
        "again", [(MONDAY, ",(OCoLC)8"), (TUESDAY, ",(OCoLC)3")], run_dates=[TUESDAY]
    )

    store = SentFileStore(SharedPath(spark, tmp_path / "sent"))
    assert collect_sorted_tuples(store.read("numbers"), "run_date", "number") == [
        (MONDAY, 1),
        (TUESDAY, 3),
    ]
    assert collect_sorted_tuples(store.read("quarantine")) == [
        (101, MONDAY, "ADD", "c", ' ",(OC')
    ]
    assert collect_sorted_tuples(store.read("files"), "run_date", "line_count") == [
        (MONDAY, 3),
        (TUESDAY, 1),
    ]
    (input_file,) = store.read("numbers", [TUESDAY]).inputFiles()
    assert "/0000000002-" in input_file and f"/run_date={TUESDAY}/" in input_file
    assert len(store.read("numbers").inputFiles()) == 2


def test_ingests_directory_of_historical_feed_files(spark, tmp_path):
    settings = [entry(1, "101", file_prefix="é.x")]
    source = write_catalog(tmp_path / "catalog", library_settings=settings)
    # The truncated line is synthetic test data.
    for stem, operation, text in [
        ("9101.é.x.20250310", ADD, "\ufeffheader\r\n,(OCoLC)1\r\n,(OCoLC)1\r\n,(OC"),
        ("8101.é.x.20250311", DELETE, "header\n,(OCoLC)2\n"),
        ("9101.é.x.20250311", ADD, "header\r\n"),
        ("7.former.20250311", ADD, "header\r\n,(OCoLC)3\r\n"),
    ]:
        (tmp_path / f"{stem}.{FILE_SUFFIXES[operation]}").write_bytes(text.encode())
    assert collect_sorted_tuples(archive_ingest(spark, source, files_dir=tmp_path)) == [
        (None, TUESDAY, ADD, None, 1, 0, 1, 0),
        (101, MONDAY, ADD, "9101", 3, 1, 1, 1),
        (101, TUESDAY, DELETE, "8101", 1, 0, 1, 0),
    ]
