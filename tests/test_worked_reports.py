"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime

from shelfsync.plans import (
    archive,
    catalog_checks,
    changes,
    feeds,
    history,
    holdings,
    numbers,
    what_if,
)
from tests.support import (
    FINAL,
    RECENT_TIMESTAMP,
    OLD_TIMESTAMP,
    OTHER_LIBRARY,
    SINCE,
    ONE_MICROSECOND,
    deleted,
    entry,
    event,
    make_item,
    number,
    sent,
    collect_sorted_tuples,
    write_catalog,
)


def march_date(day: int) -> date:
    return date(2025, 3, day)


def test_control_number_validation_uses_first_matching_rule(spark, tmp_path):
    # Synthetic values, most of them intentionally malformed.
    values = [
        None,
        "  ",
        " (OCoLC)1",
        "(OCoLC)  ",
        "(OCoLC)1\n",
        "(OCoLC)١",
        number(2**63),
    ]
    rows = [
        *enumerate(values),
        (7, "(ocolc) +007 "),
        (7, "(ocolc) +007 "),
        (8, "(OCoLC)-0"),
    ]
    result_df = numbers.control_number_validation(
        spark, write_catalog(tmp_path, control_numbers=rows)
    )
    assert collect_sorted_tuples(result_df.drop("control_number")) == [
        (0, 1, "blank", None, None),
        (1, 1, "blank", None, None),
        (2, 1, "other_prefix", None, None),
        (3, 1, "no_suffix", None, None),
        (4, 1, "not_integer", None, None),
        (5, 1, "not_integer", None, None),
        (6, 1, "overflow", None, None),
        (7, 2, "valid", 7, "(OCoLC)7"),
        (8, 1, "valid", 0, "(OCoLC)0"),
    ]


def test_bib_sync_numbers_are_sorted_numerically(spark, tmp_path):
    rows = [(1, number(value)) for value in (1000, "0900", 900, 20000)]
    rows += [(2, number(-1)), (3, "other"), (None, number(4))]
    result_df = numbers.bib_sync_numbers(
        spark, write_catalog(tmp_path, control_numbers=rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 900, [1000, 20000], 3),
        (2, -1, [], 1),
    ]


def test_control_number_repair_requires_prefix_and_positive_int64(spark, tmp_path):
    # Synthetic values, intentionally malformed.
    rows = [(1, " OCM007.\t"), (2, "(OCoLC) on12"), (2, number(5)), (None, "ocm1")]
    rows += [(3, value) for value in ("123", "ocm0", "ocm 1", "ocn1..", f"on{2**63}")]
    result_df = numbers.control_number_repair(
        spark, write_catalog(tmp_path, control_numbers=rows * 2)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, " OCM007.\t", number(7), True),
        (2, "(OCoLC) on12", number(12), False),
    ]


def test_delete_is_blocked_only_by_same_tenant_item_in_cluster(spark, catalog):
    items = [
        make_item(1, item_status=11),
        make_item(3),
        make_item(4, item_status=11),
        make_item(5, **OTHER_LIBRARY),
    ]
    source = catalog(items, {2: [1, 3], 3: [3, 0], 4: [5, 0]})
    assert collect_sorted_tuples(numbers.cluster_safe_deletes(spark, source)) == [
        (101, number(5), 4)
    ]


def test_recent_loss_requires_status_and_timestamp_to_match_in_same_row(
    spark, tmp_path
):
    duplicate_event = event(1, 7, 1, SINCE)
    events = [
        duplicate_event,
        duplicate_event,
        event(2, 7, 1, SINCE - ONE_MICROSECOND),
        event(2, 1, 2, RECENT_TIMESTAMP),
    ]
    events += [
        event(3, None, 1, RECENT_TIMESTAMP),
        event(3, 7, 1, OLD_TIMESTAMP, changed_at=None),
        event(None, 7, 1, RECENT_TIMESTAMP),
    ]
    result_df = feeds.item_history_summary(
        spark, write_catalog(tmp_path, item_history=events)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 2, True),
        (2, 2, False),
        (3, 2, False),
    ]


def test_title_state_counts_use_first_matching_delete_reason(spark, catalog):
    items = [make_item(1, item_status=7, **deleted(SINCE))]
    items += [make_item(2, **deleted(SINCE)), make_item(2, record_status=None)]
    items += [
        make_item(3, **deleted(SINCE - ONE_MICROSECOND)),
        make_item(3, item_status=7),
    ]
    items += [make_item(4, **deleted(RECENT_TIMESTAMP)), make_item(4, item_status=None)]
    assert collect_sorted_tuples(feeds.title_state_counts(spark, catalog(items))) == [
        (101, 1, 0, 1, 1, 1, "all_terminal"),
        (101, 2, 0, 1, 0, 2, "deleted_in_period"),
        (101, 3, 0, 0, 1, 2, None),
        (101, 4, 1, 1, 0, 2, None),
    ]


def test_add_reasons_include_all_items_tied_for_earliest(spark, catalog):
    arrivals = [
        (1, SINCE),
        (1, SINCE),
        (1, SINCE + ONE_MICROSECOND),
        (2, RECENT_TIMESTAMP),
        (77, RECENT_TIMESTAMP),
        (3, OLD_TIMESTAMP),
    ]
    items = [
        make_item(bib_id, item_id=item_id, first_available_at=ts)
        for item_id, (bib_id, ts) in enumerate(arrivals)
    ]
    return_events = [event(item_id, 10, 1, RECENT_TIMESTAMP) for item_id in (1, 1, 5)]
    assert collect_sorted_tuples(
        feeds.add_reasons(spark, catalog(items, {2: []}, item_history=return_events))
    ) == [
        (0, 101, 1, True, False, "sent", number(1)),
        (1, 101, 1, True, True, "sent", number(1)),
        (3, 101, 2, True, False, "no_number", None),
        (4, 101, 77, True, False, "no_bib", None),
        (5, 101, 3, False, True, "sent", number(3)),
    ]


def test_status_policy_impact_reports_only_numbers_that_differ_between_policies(
    spark, catalog
):
    items = [
        make_item(1, item_status=16),
        make_item(2, item_id=2),
        make_item(3, item_status=20),
    ]
    items += [make_item(4, item_status=7)]
    source = catalog(items, {4: [3]}, item_history=[event(2, 8, 1, SINCE)])
    assert collect_sorted_tuples(what_if.status_policy_impact(spark, source)) == [
        (101, "ADD", number(2), "gained"),
        (101, "DELETE", number(1), "lost"),
    ]


def test_status_breakdown_keeps_unknown_codes_and_items_without_tenant(spark, catalog):
    items = [
        make_item(1),
        make_item(1),
        make_item(None),
        make_item(2, item_status=99, record_status=None),
    ]
    items += [make_item(1, branch_id=branch_id) for branch_id in (None, 5, 1)]
    result_df = catalog_checks.item_status_breakdown(
        spark, catalog(items, item_statuses=[(1, "In")])
    )
    assert collect_sorted_tuples(result_df) == [
        (None, 1, FINAL, "In", "Final", 3, 1.0),
        (101, 1, FINAL, "In", "Final", 3, 0.75),
        (101, 99, None, None, None, 1, 0.25),
    ]


def test_uncovered_branches_use_first_matching_reason(spark, catalog):
    items = [
        make_item(1, branch_id=branch_id) for branch_id in (None, 1, 101, 1000, 1000)
    ]
    source = catalog(items, library_settings=[entry(1, "101", delete_collection_id="")])
    assert collect_sorted_tuples(catalog_checks.uncovered_branches(spark, source)) == [
        (None, "ADD", "unknown_branch", 1),
        (None, "DELETE", "unknown_branch", 1),
        (1, "ADD", "no_parent", 1),
        (1, "DELETE", "no_parent", 1),
        (101, "ADD", "not_configured", 1),
        (101, "DELETE", "not_configured", 1),
        (1000, "DELETE", "job_not_planned", 2),
    ]


def test_rollup_counts_each_organization_once_even_with_cycles(spark, catalog):
    org_rows = [(1, 99), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5), (7, 7)]
    items = [make_item(1, branch_id=branch_id) for branch_id in (2, 3, 3, 6, 7)]
    result_df = catalog_checks.organization_rollup(
        spark, catalog(items, organizations=org_rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 0, 3, 3, 1),
        (2, 1, 1, 2, 3, 2),
        (3, 1, 2, 1, 2, 0),
        (4, None, None, 3, 1, 0),
        (5, None, None, 3, 1, 1),
        (6, None, None, 1, 1, 0),
        (7, None, None, 1, 1, 1),
    ]


def test_integrity_report_lists_every_foreign_key_even_if_valid_or_table_is_empty(
    spark, catalog
):
    source = catalog(
        [make_item(bib_id) for bib_id in (1, None, 88, 77, 77)],
        item_statuses=[(1, "In")],
    )
    assert collect_sorted_tuples(
        catalog_checks.catalog_integrity_report(spark, source)
    ) == [
        ("control_numbers", "bib_id", 9, 0, 0, 0, None),
        ("item_history", "item_id", 0, 0, 0, 0, None),
        ("item_history", "old_item_status", 0, 0, 0, 0, None),
        ("item_records", "bib_id", 5, 1, 3, 2, 77),
        ("item_records", "branch_id", 5, 0, 0, 0, None),
        ("item_records", "item_status", 5, 0, 0, 0, None),
        ("item_records", "record_status", 5, 0, 0, 0, None),
        ("organizations", "parent_org_id", 5, 1, 0, 0, None),
    ]


def test_number_coverage_distinguishes_null_material_from_rollup_total(spark, catalog):
    items = [
        make_item(1),
        make_item(1),
        make_item(2),
        make_item(3, is_ill=True),
        make_item(77),
    ]
    items += [make_item(1, **OTHER_LIBRARY), make_item(4, **OTHER_LIBRARY)]
    source = catalog(items, {1: [1, 11], 2: [], 4: [4, "04"]})
    assert collect_sorted_tuples(holdings.number_coverage(spark, source)) == [
        ("all", None, None, 3, 2, 1, 2 / 3),
        ("material", 101, None, 2, 1, 1, 0.5),
        ("material", 102, None, 2, 2, 1, 1.0),
        ("tenant", 101, None, 2, 1, 1, 0.5),
        ("tenant", 102, None, 2, 2, 1, 1.0),
    ]


def test_overlap_and_closure_impact_count_distinct_numbers_not_bibs(spark, catalog):
    bibs_by_branch = {1000: (1, 1, 2, 3, 4), 1002: (2,), 1001: (5, 6), 1003: (7,)}
    source = catalog(
        [
            make_item(bib_id, branch_id=branch_id)
            for branch_id, bib_ids in bibs_by_branch.items()
            for bib_id in bib_ids
        ],
        {4: [1], 5: [1]},
        organizations=[(1000, 101), (1002, 101), (1001, 102), (1003, 103)],
    )
    assert collect_sorted_tuples(holdings.holdings_overlap(spark, source)) == [
        (101, 102, 1, 3, 2, 0.25)
    ]
    assert collect_sorted_tuples(holdings.branch_closure_impact(spark, source)) == [
        (1000, 101, 3, 2, 1),
        (1001, 102, 2, 2, 1),
        (1002, 101, 1, 0, 0),
        (1003, 103, 1, 1, 1),
    ]


def test_monthly_holdings_change_never_dates_loss_before_gain(spark, catalog):
    july_start = datetime(2024, 7, 1)
    items = [
        make_item(1, **deleted(july_start - ONE_MICROSECOND)),
        make_item(1, **deleted(RECENT_TIMESTAMP)),
        make_item(2, **deleted(None)),
    ]
    items += [
        make_item(3, first_available_at=july_start, **deleted(OLD_TIMESTAMP)),
        make_item(3, first_available_at=None),
    ]
    assert collect_sorted_tuples(
        holdings.monthly_holdings_change(spark, catalog(items))
    ) == [
        (101, date(2024, 6, 1), 2, 0, 2),
        (101, date(2024, 7, 1), 1, 1, 2),
        (101, march_date(1), 0, 1, 1),
    ]


def test_status_transitions_deduplicate_events_and_keep_null_statuses(spark, tmp_path):
    duplicate_event = event(1, 1, 7, RECENT_TIMESTAMP)
    month_start = datetime(2025, 3, 1)
    events = [
        duplicate_event,
        duplicate_event,
        event(1, 1, 7, month_start),
        event(None, 1, 7, RECENT_TIMESTAMP),
        event(2, 1, 1, RECENT_TIMESTAMP),
    ]
    events += [
        event(None, None, None, month_start - ONE_MICROSECOND),
        event(3, 1, 7, RECENT_TIMESTAMP, changed_at=None),
    ]
    result_df = history.status_transitions(
        spark, write_catalog(tmp_path, item_history=events)
    )
    assert collect_sorted_tuples(result_df) == [
        (date(2025, 2, 1), None, None, 1, 0, 1.0),
        (march_date(1), 1, 1, 1, 1, 0.25),
        (march_date(1), 1, 7, 3, 1, 0.75),
    ]


def test_repeats_are_filtered_after_applying_delete_precedence(spark, catalog):
    items = [
        make_item(bib_id, first_available_at=RECENT_TIMESTAMP) for bib_id in (1, 2, 3)
    ]
    items += [
        make_item(bib_id, first_available_at=RECENT_TIMESTAMP, item_status=7)
        for bib_id in (4, 5)
    ]
    archive_rows = [
        sent(9, 1),
        sent(9, 2),
        sent(9, 2, "DELETE"),
        sent(8, 4),
        sent(8, 5, "DELETE"),
    ]
    assert collect_sorted_tuples(
        archive.feeds_without_repeats(spark, catalog(items, feed_archive=archive_rows))
    ) == [
        (101, number(2), "ADD", "DELETE", march_date(9)),
        (101, number(3), "ADD", None, None),
        (101, number(4), "DELETE", "ADD", march_date(8)),
    ]


def test_holding_period_spans_first_add_to_next_delete(spark, catalog):
    archive_rows = [sent(day, 1) for day in (2, 3, 4, 6)] + [
        sent(day, 1, "DELETE") for day in (1, 4, 5)
    ]
    source = catalog(feed_archive=[*archive_rows, sent(1, 2, "DELETE")])
    assert collect_sorted_tuples(archive.reported_holding_periods(spark, source)) == [
        (101, number(1), march_date(2), march_date(4), 2),
        (101, number(1), march_date(6), None, 2),
    ]


def test_run_gap_must_exceed_two_days_and_ends_at_next_lookback_window(spark, catalog):
    gap_start = datetime(2025, 3, 3)
    gap_end = datetime(2025, 3, 4)
    arrivals = enumerate(
        [gap_start - ONE_MICROSECOND, gap_start, gap_end - ONE_MICROSECOND, gap_end], 1
    )
    items = [make_item(bib_id, first_available_at=ts) for bib_id, ts in arrivals]
    source = catalog(items, feed_archive=[sent(day, 1) for day in (1, 3, 6)])
    assert collect_sorted_tuples(archive.missed_run_gaps(spark, source)) == [
        (101, march_date(3), march_date(6), 1, 2),
        (101, march_date(6), march_date(12), 4, 0),
    ]


def test_vanished_title_deletes_require_last_item_row_to_be_removed(spark, catalog):
    def make_change_event(change_id: int, change_type: str, row: dict) -> dict:
        return row | {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": RECENT_TIMESTAMP,
            "loaded_at": RECENT_TIMESTAMP,
        }

    items = [make_item(bib_id, item_id=bib_id) for bib_id in (1, 2, 3, 5)]
    items += [make_item(3, item_status=7), make_item(4, item_id=4, item_status=7)]
    change_log = [
        make_change_event(item_id, "purge", {"item_id": item_id})
        for item_id in (1, 3, 4)
    ]
    change_log.append(
        make_change_event(2, "update", make_item(2, item_id=2, **OTHER_LIBRARY))
    )
    result_df = changes.vanished_title_deletes(
        spark, catalog(items, {5: [2]}, item_changes=change_log)
    )
    assert collect_sorted_tuples(result_df) == [
        (101, number(1), 1, False),
        (101, number(2), 1, True),
    ]
