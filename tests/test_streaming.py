"""Tests for streaming jobs with late-arriving events, duplicate delivery and crash recovery."""

import json
import random
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from shelfsync.schedule import DEFAULT_SINCE
from shelfsync.session import SHUFFLE_PARTITIONS, TASK_ROWS_SETTING
from shelfsync.sources.catalog import open_catalog
from shelfsync.storage import partitions, tables
from shelfsync.storage.paths import SharedPath
from shelfsync.streaming import unrecovered_losses
from shelfsync.streaming.history_landing import HistoryLanding, stream_history_landing
from shelfsync.streaming.holding_flips import HoldingFlips
from shelfsync.streaming.job import read_inbox
from shelfsync.streaming.lookback_counts import LookbackCounts
from shelfsync.streaming.recovered_adds import RecoveredAdds
from shelfsync.streaming.unrecovered_losses import UnrecoveredLosses
from shelfsync.streaming.weeding_sessions import (
    WeedingSessions,
    stream_weeding_sessions,
)
from tests.support import (
    RECENT_TIMESTAMP,
    make_arrow_table,
    assert_matches_spec,
    query_duckdb,
    event,
    get_executed_plan,
    make_item,
    session_settings,
    collect_sorted_tuples,
    write_catalog,
)

JOBS = {
    "stream_history_landing": lambda folder, _: HistoryLanding(folder),
    "stream_recovered_adds": lambda folder, source: RecoveredAdds(
        folder, source, DEFAULT_SINCE
    ),
    "stream_holding_flips": HoldingFlips,
    "stream_lookback_counts": LookbackCounts,
    "stream_weeding_sessions": lambda folder, _: WeedingSessions(folder),
    "stream_unrecovered_losses": lambda folder, _: UnrecoveredLosses(folder),
}
NOON = datetime(2025, 1, 15, 12)


class FileStreamFeeder:
    """Feeds events to a streaming job, one Parquet file at a time."""

    def __init__(self, folder):
        self.folder = folder
        folder.mkdir()

    def deliver(self, job, rows) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(job.table, rows), self.folder / file_name)
        job.start(read_inbox(job.spark, self.folder, job.table)).awaitTermination()


@pytest.fixture
def inbox(tmp_path):
    return FileStreamFeeder(tmp_path / "inbox")


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, tmp_path / "state")


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_events_and_crash_after_write(
    spark, awkward, inbox, folder, name
):
    catalog = open_catalog(spark, awkward)
    job = JOBS[name](folder, catalog)
    rows = query_duckdb(awkward, f"FROM {job.table}")
    random.Random(0).shuffle(rows)
    inbox.deliver(job, rows[0::3])

    def write_and_crash(batch):
        type(job).write(job, batch)
        raise RuntimeError("crashed")

    job.write = write_and_crash
    with pytest.raises(StreamingQueryException, match="crashed"):
        inbox.deliver(job, rows[1::3])

    restarted_job = JOBS[name](folder, catalog)
    inbox.deliver(restarted_job, rows[2::3] + rows[:200])
    result_df = restarted_job.result()
    if "due_at" in result_df.columns:
        result_df = result_df.filter("due_at <= TIMESTAMP_NTZ '2025-03-12 03:00:00'")
    assert_matches_spec(result_df, name, awkward)


def test_late_withdrawal_merges_two_sessions(inbox, folder):
    job = WeedingSessions(folder)
    first, middle, last = (
        event(1, 1, 11, NOON + timedelta(hours=hour)) for hour in range(3)
    )
    inbox.deliver(job, [first, last])
    assert collect_sorted_tuples(job.result(), "withdrawals") == [(1,), (1,)]
    inbox.deliver(job, [middle, first])
    assert collect_sorted_tuples(job.result()) == [(1000, NOON, last["changed_at"], 3)]


def test_late_return_resolves_loss_only_within_grace_period(inbox, folder):
    job = UnrecoveredLosses(folder)
    due_at = NOON + timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    return_times = {1: NOON - epsilon, 2: NOON, 3: due_at, 4: due_at + epsilon}
    inbox.deliver(job, [event(item_id, 1, 7, NOON) for item_id in return_times])
    assert job.result().count() == 4
    inbox.deliver(
        job,
        [
            event(item_id, 7, 1, returned_at)
            for item_id, returned_at in return_times.items()
        ],
    )
    assert collect_sorted_tuples(job.result(), "item_id") == [(1,), (4,)]


def test_reverted_holding_flip_is_removed_from_result(spark, inbox, folder, tmp_path):
    item = make_item(1)
    source = write_catalog(tmp_path / "catalog", bibs=[(1,)], item_records=[item])
    job = HoldingFlips(folder, open_catalog(spark, source))
    inbox.deliver(job, [make_update_event(item, 2, branch_id=1001)])
    assert collect_sorted_tuples(job.result()) == [
        (101, 1, "DELETE", 1, 0),
        (102, 1, "ADD", 0, 1),
    ]
    inbox.deliver(
        job,
        [make_update_event(item, 3), make_update_event(item, 1, change_type="purge")],
    )
    assert collect_sorted_tuples(job.result()) == []


def test_landed_date_partition_can_be_read_independently(spark, empty, inbox, folder):
    job = HistoryLanding(folder)
    valid = event(1, 1, 2, NOON)
    invalid = event(None, 1, 2, NOON)
    inbox.deliver(
        job, [valid, valid, invalid, invalid, event(2, 1, 2, NOON + timedelta(days=1))]
    )
    partition_df = spark.read.parquet(f"{folder}/landed/change_date=2025-01-15")
    assert collect_sorted_tuples(partition_df) == [tuple(valid.values())]
    catalog = open_catalog(spark, empty).with_tables(item_history=job.landed())
    assert "PartitionFilters: [isnotnull(change_date" in get_executed_plan(
        catalog.history_since(NOON)
    )
    assert collect_sorted_tuples(job.quarantine()) == [
        (*invalid.values(), date(2025, 1, 15))
    ]


def test_landing_ignores_uncommitted_files_from_killed_writer(inbox, folder, tmp_path):
    job = HistoryLanding(folder)
    rows = [event(1, 1, 2, NOON)]
    task_dir = (
        tmp_path
        / "state/landed/_temporary/0/task_2025_0001_m_000000/change_date=2025-01-15"
    )
    task_dir.mkdir(parents=True)
    pq.write_table(make_arrow_table(job.table, rows), task_dir / "part-00000.parquet")
    inbox.deliver(job, rows)
    assert job.landed().count() == 1


def count_partitions_before_aggregation(df) -> int:
    """Return the first shuffle's partition count, asserting that no aggregation precedes it."""
    first_shuffle = get_executed_plan(df).split("FileScan")[0].rsplit("Exchange", 1)[1]
    assert "Aggregate" not in first_shuffle
    return int(re.search(r", (\d+)\)", first_shuffle)[1])


def test_landing_and_counting_scale_partition_count_with_batch_size(
    spark, inbox, folder, tmp_path
):
    job = HistoryLanding(folder)
    rows = [event(i % 300, 1, 2, NOON) for i in range(400)]
    invalid_rows = [event(None, 1, 2, NOON), event(1, 1, 2, None, loaded_at=NOON)]
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        inbox.deliver(job, rows + rows[:20] + 2 * invalid_rows)
        counts_df = job.result()
    files = (tmp_path / "state" / "landed").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 20
    assert count_partitions_before_aggregation(counts_df) >= 40
    assert collect_sorted_tuples(counts_df) == [
        (None, 0, 1, 0),
        (NOON.date(), 400, 1, 300),
    ]


def test_deduplication_sizes_partitions_for_batch_and_seen_events(spark, tmp_path):
    rows = [event(item_id, 1, 2, NOON) for item_id in range(200)]
    batch_df, seen_df = (
        open_catalog(spark, write_catalog(tmp_path / name, item_history=events))[
            "item_history"
        ]
        for name, events in {"batch": rows[100:] * 2, "seen": rows[:150]}.items()
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        new_events_df = partitions.deduplicate_new_events(batch_df, 200, seen_df)
    assert count_partitions_before_aggregation(new_events_df) >= 35
    assert collect_sorted_tuples(new_events_df) == [
        tuple(row.values()) for row in rows[150:]
    ]


def test_backfill_stages_batches_without_sorting(spark, folder, tmp_path, monkeypatch):
    rows = [event(i, 1, 2, NOON + timedelta(days=i % 2)) for i in range(6)]
    source = write_catalog(tmp_path / "catalog", item_history=rows)
    partition_columns = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        partition_columns.update(kwargs.get("partitionBy", []))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    counts_df = stream_history_landing(spark, source, batches=2, state_dir=folder)
    assert partition_columns == {"change_date"}
    assert_matches_spec(counts_df, "stream_history_landing", source)


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Yield a function that counts scans by directory name prefix in the plans executed so far."""
    plans, df_class = [], type(spark.range(0))

    def patch_action(cls, action, get_df):
        original_action = getattr(cls, action)

        def record_and_run(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, record_and_run)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "count"):
        patch_action(df_class, action, lambda df: df)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda prefix: len(
            re.findall(rf"Location: [^\]]*/{prefix}", "".join(plans))
        )


def test_landing_scans_staged_batch_once_per_output_table(spark, catalog, scans_of):
    rows = [
        event(1, 1, 2, NOON),
        event(None, 1, 2, NOON),
        event(1, 1, 2, None, loaded_at=NOON),
    ]
    counts_df = stream_history_landing(spark, catalog(item_history=2 * rows), batches=1)
    assert (scans_of("batch-"), scans_of("landed")) == (2, 0)
    assert collect_sorted_tuples(counts_df) == [(None, 0, 1, 0), (NOON.date(), 1, 1, 1)]


def test_landing_handles_empty_all_invalid_and_all_valid_batches(inbox, folder):
    job = HistoryLanding(folder)
    valid = event(1, 1, 2, NOON)
    invalid = event(None, 1, 2, NOON)
    for rows in ([], [invalid], [valid], [invalid, valid]):
        inbox.deliver(job, rows)
    assert collect_sorted_tuples(job.result()) == [(NOON.date(), 1, 1, 1)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_staged_batch_is_scanned_once_for_recoveries_and_once_for_losses(
    spark, catalog, scans_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(unrecovered_losses, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [event(1, 1, 7, NOON), event(2, 1, 10, NOON), event(2, 10, 1, NOON)]
    rows += [
        event(None, 1, 7, NOON),
        event(1, 7, None, NOON),
        event(1, 7, 1, None, loaded_at=NOON),
    ]
    source = catalog(item_history=2 * rows)
    overdue_df = unrecovered_losses.stream_unrecovered_losses(spark, source, batches=1)
    assert scans_of("batch-") == 2
    assert collect_sorted_tuples(overdue_df) == [
        (rows[0]["history_id"], 1, 7, NOON, NOON + timedelta(days=30))
    ]


def test_batch_without_losses_or_recoveries_is_noop(inbox, folder):
    job = UnrecoveredLosses(folder)
    for rows in ([], [event(1, 1, 7, NOON)], [event(1, 7, 11, NOON)]):
        inbox.deliver(job, rows)
    assert collect_sorted_tuples(job.result(), "item_id") == [(1,)]


def test_reusing_state_dir_with_different_settings_raises(folder):
    WeedingSessions(folder)
    with pytest.raises(ValueError, match="use a new folder"):
        WeedingSessions(folder, gap=timedelta(minutes=5))


@pytest.mark.parametrize("files", [1, 2, 3, 10])
@pytest.mark.parametrize("is_rewritten", [False, True])
def test_second_backfill_reads_all_events_regardless_of_file_layout(
    spark, folder, tmp_path, files, is_rewritten
):
    events = [event(1, 1, 11, NOON + timedelta(hours=2 * i)) for i in range(20)]
    table_dir = tmp_path / "item_history.parquet"
    table_dir.mkdir()

    def export_and_backfill(rows, prefix):
        for part in range(files):
            part_table = make_arrow_table("item_history", rows[part::files])
            pq.write_table(part_table, table_dir / f"{prefix}{part}.parquet")
        return stream_weeding_sessions(spark, tmp_path, batches=1, state_dir=folder)

    export_and_backfill(events[:10], "a")
    sessions_df = export_and_backfill(
        *(events, "a") if is_rewritten else (events[10:], "b")
    )
    assert collect_sorted_tuples(sessions_df) == [
        (1000, *2 * [row["changed_at"]], 1) for row in events
    ]


def test_live_stream_after_backfill_deduplicates_event_redelivered_months_late(
    spark, inbox, folder, tmp_path
):
    backfilled_event = event(1, 1, 11, NOON)
    live_event = event(2, 1, 11, NOON + timedelta(minutes=5))
    much_later_event = event(3, 1, 11, NOON + timedelta(days=200))
    source = write_catalog(tmp_path / "catalog", item_history=[backfilled_event])
    with session_settings(spark, {SHUFFLE_PARTITIONS: "2000"}):
        stream_weeding_sessions(spark, source, state_dir=folder)
        job = WeedingSessions(folder)
        inbox.deliver(job, [much_later_event])
        inbox.deliver(job, [backfilled_event, live_event])
    assert collect_sorted_tuples(job.result(), "ended_at", "withdrawals") == [
        (live_event["changed_at"], 2),
        (much_later_event["changed_at"], 1),
    ]
    checkpoint_dir = tmp_path / "state" / "checkpoint"
    settings = json.loads(
        (checkpoint_dir / "offsets" / "1").read_text().splitlines()[1]
    )["conf"]
    assert settings[SHUFFLE_PARTITIONS] == "2000"
    assert not (checkpoint_dir / "state").exists()


def make_update_event(item: dict, change_id: int, **overrides) -> dict:
    changed_at = NOON + timedelta(hours=change_id)
    return (
        item
        | {"change_id": change_id, "change_type": "update", "changed_at": changed_at}
        | overrides
    )


@pytest.fixture
def opened_files(monkeypatch):
    """Record the input files of every table that a job reads."""
    input_files = set()
    original_read = tables.read_partitions

    def read_and_record(*args):
        df = original_read(*args)
        input_files.update(df.inputFiles())
        return df

    for module in (tables, partitions, unrecovered_losses):
        monkeypatch.setattr(module, "read_partitions", read_and_record)
    return input_files


@pytest.mark.parametrize(
    ("name", "arrival", "partitions_per_table"),
    [
        (
            "stream_holding_flips",
            lambda i: make_update_event(make_item(i, item_id=i), i, item_status=7),
            1,
        ),
        (
            "stream_recovered_adds",
            lambda i: event(i, 7, 1, RECENT_TIMESTAMP + timedelta(i % 9)),
            1,
        ),
        (
            "stream_unrecovered_losses",
            lambda i: event(i, 1, 7, RECENT_TIMESTAMP + timedelta(i % 9 * 30)),
            2,
        ),
    ],
)
def test_single_event_batch_reads_only_affected_partitions_and_writes_only_affected_rows(
    spark, inbox, folder, tmp_path, opened_files, name, arrival, partitions_per_table
):
    source = write_catalog(
        tmp_path / "catalog",
        bibs=[(i,) for i in range(201)],
        control_numbers=[(i, f"(OCoLC){i}") for i in range(201)],
        item_records=[make_item(i, item_id=i) for i in range(201)],
    )
    job = JOBS[name](folder, open_catalog(spark, source))
    state_dir = tmp_path / "state"
    inbox.deliver(job, [arrival(i) for i in range(200)])
    existing_files = set(state_dir.rglob("*.parquet"))
    opened_files.clear()
    # Truncate the large catalog tables so that the job fails if it reads them again.
    for table in ("bibs", "control_numbers", "item_records"):
        (tmp_path / "catalog" / f"{table}.parquet").write_bytes(b"")

    inbox.deliver(job, [arrival(200)])

    assert opened_files
    for table in state_dir.iterdir():
        scanned_dirs = {
            file.split("/")[-2]
            for file in opened_files
            if f"/state/{table.name}/" in file
        }
        new_files = set(table.rglob("*.parquet")) - existing_files
        assert len(scanned_dirs) <= partitions_per_table and all(
            "=" in dir_name for dir_name in scanned_dirs
        )
        assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 1
    assert job.result().count() == 201
