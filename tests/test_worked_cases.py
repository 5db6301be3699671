"""Edge-case tests for jobs, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

from shelfsync.plans import (
    archive,
    cleanup,
    feed_checks,
    history,
    holdings,
    numbers,
    retrospect,
)
from shelfsync.plans.landing import latest_snapshot
from shelfsync.plans.steps import numeric_suffix
from shelfsync.sources.catalog import open_catalog
from shelfsync.storage.paths import SharedPath
from tests.support import (
    RECENT_TIMESTAMP,
    OLD_TIMESTAMP,
    OTHER_LIBRARY,
    SINCE,
    ONE_MICROSECOND,
    deleted,
    event,
    make_item,
    number,
    sent,
    collect_sorted_tuples,
    write_catalog,
)


def test_numeric_suffix_must_fit_in_int64(spark, tmp_path):
    values = [-(2**63) - 1, -(2**63), 2**63 - 1, 2**63]
    source = write_catalog(
        tmp_path, control_numbers=list(enumerate(map(number, values)))
    )
    assert collect_sorted_tuples(numeric_suffix(spark, source)) == [
        (1, "(OCoLC)-9223372036854775808"),
        (2, "(OCoLC)9223372036854775807"),
    ]


def test_mass_delete_guard_requires_at_least_ten_titles_and_over_ten_percent(
    spark, tmp_path
):
    title_counts = {101: (90, 10), 102: (89, 10), 103: (0, 9), 104: (0, 0)}
    items = [
        make_item(
            bib_id,
            branch_id=10 * tenant_id,
            item_status=1 if bib_id < active_count else 11,
        )
        for tenant_id, (active_count, withdrawn_count) in title_counts.items()
        for bib_id in range(active_count + withdrawn_count)
    ]
    source = write_catalog(
        tmp_path,
        organizations=[(10 * tenant_id, tenant_id) for tenant_id in title_counts],
        item_records=[
            *items,
            make_item(1, branch_id=1040, **deleted(SINCE - ONE_MICROSECOND)),
        ],
    )
    assert collect_sorted_tuples(feed_checks.mass_delete_guard(spark, source)) == [
        (101, 90, 10, 0.1, False),
        (102, 89, 10, 10 / 99, True),
        (103, 0, 9, 1.0, False),
        (104, 0, 0, None, False),
    ]


def test_feed_checks_report_conflicts_still_held_deletes_and_last_holders(
    spark, catalog
):
    items = [
        make_item(1, first_available_at=SINCE, item_status=7),
        make_item(2, first_available_at=SINCE - ONE_MICROSECOND, item_status=7),
        make_item(3, first_available_at=RECENT_TIMESTAMP),
        make_item(4, **deleted(SINCE)),
        make_item(5, first_available_at=RECENT_TIMESTAMP, item_status=7),
        make_item(6),
        make_item(6),
        make_item(1, **OTHER_LIBRARY),
        make_item(3, **OTHER_LIBRARY),
    ]
    source = catalog(items, {4: [3], 6: [4, 5, 5]})
    assert collect_sorted_tuples(feed_checks.feed_conflicts(spark, source)) == [
        (101, number(1), True, "DELETE"),
        (101, number(3), False, "ADD"),
        (101, number(5), True, "ADD"),
    ]
    assert collect_sorted_tuples(feed_checks.deletes_still_held(spark, source)) == [
        (101, number(3), 1, 3, 1),
        (101, number(5), 1, 6, 2),
    ]
    assert collect_sorted_tuples(feed_checks.last_holder_alerts(spark, source)) == [
        (number(1), 1, 1, 102),
        (number(2), 1, 0, None),
        (number(5), 1, 1, 101),
    ]


def test_missed_adds_include_returns_and_replacements_since_period_start(
    spark, catalog
):
    items = [
        make_item(1, item_id=1),
        make_item(2, item_id=2),
        make_item(3, item_id=3),
        *[
            make_item(4, **deleted(OLD_TIMESTAMP)),
            make_item(4, first_available_at=SINCE),
        ],
        *[
            make_item(5, **deleted(OLD_TIMESTAMP)),
            make_item(5, first_available_at=SINCE - ONE_MICROSECOND),
        ],
        *[
            make_item(6, **deleted(OLD_TIMESTAMP)),
            make_item(6, first_available_at=RECENT_TIMESTAMP),
        ],
        make_item(6, first_available_at=None),
    ]
    events = [event(1, 8, 1, SINCE), event(2, 8, 1, SINCE - ONE_MICROSECOND)]
    events += [event(3, 21, 7, RECENT_TIMESTAMP), event(3, 7, 1, RECENT_TIMESTAMP)]
    assert collect_sorted_tuples(
        feed_checks.missed_adds(spark, catalog(items, item_history=events))
    ) == [
        (101, 1, True, False),
        (101, 4, False, True),
    ]


def test_missed_deletes_use_first_matching_reason(spark, catalog):
    items = [
        *[make_item(1, is_ill=True), make_item(1, item_status=7)],
        *[
            make_item(2, is_ill=True),
            make_item(2, is_ill=None),
            make_item(2, item_status=7),
        ],
        *[
            make_item(3, **deleted(SINCE - ONE_MICROSECOND)),
            make_item(3, **deleted(None)),
        ],
        make_item(4, **deleted(SINCE)),
        *[make_item(5, **deleted(OLD_TIMESTAMP)), make_item(5, item_status=11)],
        make_item(6, is_ill=True),
        make_item(7, record_status=None),
    ]
    assert collect_sorted_tuples(feed_checks.missed_deletes(spark, catalog(items))) == [
        (101, 1, "only_ill", 2, None),
        (101, 3, "all_deleted", 2, SINCE - ONE_MICROSECOND),
        (101, 5, "mixed", 2, OLD_TIMESTAMP),
        (101, 7, "mixed", 1, None),
    ]


def test_catch_up_feeds_start_one_day_before_last_run_per_tenant(spark, catalog):
    window_start = datetime(2025, 3, 4)
    items = [
        make_item(1, first_available_at=window_start),
        make_item(2, first_available_at=window_start - ONE_MICROSECOND),
        make_item(3, **deleted(window_start)),
        make_item(1, first_available_at=SINCE - ONE_MICROSECOND, **OTHER_LIBRARY),
        make_item(2, first_available_at=SINCE, **OTHER_LIBRARY),
    ]
    source = catalog(
        items, feed_archive=[sent(1, 9), (101, date(2025, 3, 5), "ADD", "c", None)]
    )
    assert collect_sorted_tuples(archive.catch_up_feeds(spark, source)) == [
        (101, "ADD", number(1), window_start.date()),
        (101, "DELETE", number(3), window_start.date()),
        (102, "ADD", number(2), SINCE.date()),
    ]


def test_holdings_as_of_timestamp_is_inclusive(spark, catalog):
    as_of = datetime(2025, 1, 1)
    items = [
        make_item(1, first_available_at=as_of),
        make_item(2, first_available_at=as_of + ONE_MICROSECOND),
        make_item(3, **deleted(as_of)),
        make_item(4, **deleted(as_of + ONE_MICROSECOND)),
        *(make_item(bib_id, item_id=bib_id, item_status=7) for bib_id in (5, 6)),
    ]
    events = [event(5, 1, 7, as_of)]
    events += [
        event(6, old_status, 7, as_of + ONE_MICROSECOND) for old_status in (None, 1, 10)
    ]
    assert collect_sorted_tuples(
        history.holdings_as_of(spark, catalog(items, item_history=events))
    ) == [
        (101, 1, 1),
        (101, 4, 1),
        (101, 6, 1),
    ]


def test_recovery_loaded_exactly_at_run_time_is_visible_to_that_run(spark, catalog):
    run_at = datetime(2025, 3, 12, 3)
    late_event = event(1, 7, 1, SINCE, loaded_at=run_at + ONE_MICROSECOND, history_id=2)
    events = [event(1, 7, 1, SINCE, loaded_at=run_at), late_event, late_event]
    events += [
        event(None, 10, 1, SINCE - ONE_MICROSECOND, loaded_at=run_at, history_id=3)
    ]
    events += [event(1, 8, 1, OLD_TIMESTAMP, loaded_at=run_at)]
    source = catalog([make_item(1, item_id=1)], item_history=events)
    assert collect_sorted_tuples(history.late_recoveries(spark, source)) == [
        (2, 1, 101, date(2025, 3, 13), 3),
        (3, None, None, date(2025, 3, 12), 3),
    ]


def test_return_curve_treats_open_losses_as_right_censored(spark, catalog):
    events = [event(item_id, 1, 7, OLD_TIMESTAMP) for item_id in (1, 2, 3)] + [
        event(4, 1, 7, SINCE)
    ]
    events += [
        event(1, 7, 1, OLD_TIMESTAMP + timedelta(2)),
        event(2, 7, 1, OLD_TIMESTAMP + timedelta(5)),
    ]
    assert collect_sorted_tuples(
        history.return_curve(spark, catalog(item_history=events))
    ) == [
        (7, 2, 4, 1, 0.25),
        (7, 5, 2, 1, 0.625),
    ]


def test_number_is_superseded_when_still_reported_but_not_sent_by_any_held_bib(
    spark, catalog
):
    numbers_by_bib = {1: [1, 11], 2: [2, 12], 3: [3, 13], 4: [4, 14], 5: [14]}
    archive_rows = [sent(1, value) for value in (11, 12, 2, 13, 14)] + [
        sent(1, 13, "DELETE")
    ]
    source = catalog(
        [make_item(bib_id) for bib_id in numbers_by_bib],
        numbers_by_bib,
        feed_archive=archive_rows,
    )
    assert collect_sorted_tuples(archive.superseded_numbers(spark, source)) == [
        (101, number(11), date(2025, 3, 1), number(1), False),
        (101, number(12), date(2025, 3, 1), number(2), True),
    ]


def test_duplicate_holdings_match_transitively_and_ignore_placeholder_number(
    spark, catalog
):
    numbers_by_bib = {
        1: [1, 11],
        2: [11, 12],
        3: [12],
        4: [4],
        5: [4],
        6: [0, 6],
        7: [0, 7],
    }
    items = [make_item(bib_id) for bib_id in (1, 1, 3, 4, 5, 6, 7)] + [
        make_item(2, **OTHER_LIBRARY)
    ]
    assert collect_sorted_tuples(
        numbers.duplicate_holdings(spark, catalog(items, numbers_by_bib))
    ) == [(101, 1, 2, 2, 3)]


def test_sync_latency_is_measured_from_first_item_to_next_add(spark, catalog):
    available_day_by_bib = {1: 2, 2: 3, 3: 4, 4: 10, 5: 11, 6: 1, 77: 2}
    items = [
        make_item(bib_id, first_available_at=datetime(2025, 3, day))
        for bib_id, day in available_day_by_bib.items()
    ]
    archive_rows = [
        sent(2, 1),
        sent(5, 2),
        sent(6, 2),
        sent(3, 3),
        sent(7, 3),
        sent(11, 4, "DELETE"),
    ]
    source = catalog(items, {77: [2]}, feed_archive=archive_rows)
    assert collect_sorted_tuples(retrospect.sync_latency(spark, source)) == [
        (101, None, 1, None),
        (101, 0, 1, 0.25),
        (101, 3, 2, 0.75),
    ]


def test_feed_replay_uses_point_in_time_state_and_overwrites_only_replayed_dates(
    spark, catalog, tmp_path
):
    run_at = datetime(2025, 3, 3, 3)
    items = [
        make_item(1, first_available_at=run_at),
        make_item(2, item_id=2),
        make_item(3, **deleted(run_at + timedelta(1) + ONE_MICROSECOND)),
    ]
    events = [
        event(2, 1, 7, run_at - timedelta(1)),
        event(2, 7, 1, run_at, loaded_at=run_at + timedelta(2)),
    ]
    source = catalog(
        items, item_history=events, feed_archive=[sent(3, 1), sent(4, 1, "DELETE")]
    )

    def run_replay(source, first_day, last_day):
        date_range = {
            "first_run": date(2025, 3, first_day),
            "last_run": date(2025, 3, last_day),
        }
        return retrospect.feed_replay(
            spark, source, **date_range, output_dir=tmp_path / "feeds"
        )

    def collect_daily_rows(feeds_df):
        return [
            (run_date.day, *values)
            for run_date, _, *values in collect_sorted_tuples(feeds_df)
        ]

    expected = [
        (2, "DELETE", number(2), False),
        (3, "ADD", number(1), True),
        (4, "ADD", number(1), False),
        (5, "ADD", number(1), False),
        (5, "ADD", number(2), False),
        (5, "DELETE", number(3), False),
        (6, "DELETE", number(3), False),
    ]
    assert collect_daily_rows(run_replay(source, 1, 8)) == expected
    run_replay(write_catalog(tmp_path / "nothing"), 5, 5)
    feed_store = retrospect.replayed_feeds(SharedPath(spark, tmp_path / "feeds"))
    assert collect_daily_rows(feed_store.read("feeds")) == [
        row for row in expected if row[0] != 5
    ]


def test_duplicate_bib_merge_preserves_holdings_and_is_idempotent(
    spark, catalog, tmp_path
):
    numbers_by_bib = {2: [1, 12], 3: [12], 4: [0], 5: [0], 77: [1]}
    items = [make_item(bib_id) for bib_id in (1, 2, 2, 3, 4, 5, 77, None)]
    source = catalog(items, numbers_by_bib)
    tables = ("bibs", "control_numbers", "item_records")

    def run_merge(source):
        counts_df = cleanup.duplicate_bib_merge(
            spark, source, output_dir=tmp_path / "merged"
        )
        snapshot = open_catalog(spark, latest_snapshot(spark, tmp_path / "merged"))
        merged_catalog = open_catalog(spark, source).with_tables(
            **{name: snapshot[name] for name in tables}
        )
        return counts_df, merged_catalog

    counts_df, merged_once = run_merge(source)
    assert collect_sorted_tuples(counts_df)[:6] == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 3, 1, 1),
        (4, 4, 1, 1),
        (5, 5, 1, 1),
        (6, 6, 0, 1),
    ]
    before_df, after_df = (
        holdings.current_holdings(spark, src) for src in (source, merged_once)
    )
    assert collect_sorted_tuples(after_df.drop("bib_count")) == collect_sorted_tuples(
        before_df.drop("bib_count")
    )
    _, merged_twice = run_merge(merged_once)
    assert all(
        collect_sorted_tuples(merged_twice[name])
        == collect_sorted_tuples(merged_once[name])
        for name in tables
    )
    assert merged_once["item_records"].count() == len(items)
