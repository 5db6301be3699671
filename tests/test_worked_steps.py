"""Test each sync step on a small dataset against manually computed results."""

import pytest

from shelfsync.plans import steps
from tests.support import (
    RECENT_TIMESTAMP,
    OLD_TIMESTAMP,
    OTHER_LIBRARY,
    PROVISIONAL,
    SINCE,
    ONE_MICROSECOND,
    deleted,
    event,
    make_item,
    number,
    collect_sorted_tuples,
    write_catalog,
)

LOST, WITHDRAWN, UNKNOWN_STATUS = 7, 11, 99
PURGED_BIB = 9

COPIES = [
    make_item(1, item_id=1, first_available_at=SINCE),
    make_item(1, item_id=2, first_available_at=SINCE),
    make_item(1, item_id=3, first_available_at=RECENT_TIMESTAMP),
    make_item(
        1, item_id=4, first_available_at=SINCE - ONE_MICROSECOND, **OTHER_LIBRARY
    ),
    make_item(2, item_id=5, is_ill=True),
    make_item(2, item_id=6, first_available_at=RECENT_TIMESTAMP),
    make_item(3, item_id=7),
    make_item(4, item_id=8, **deleted(SINCE)),
    make_item(5, item_id=9, **deleted(SINCE - ONE_MICROSECOND)),
    make_item(PURGED_BIB, item_id=10, item_status=WITHDRAWN),
    make_item(
        6, item_id=11, record_status=PROVISIONAL, first_available_at=RECENT_TIMESTAMP
    ),
    make_item(None, item_id=12),
    make_item(1, item_id=13, branch_id=77, item_status=UNKNOWN_STATUS),
]
LOCATED_ITEM_IDS = range(1, 12)

# Synthetic control numbers, most of them malformed.
CONTROL_NUMBER_VARIANTS = [
    "(OCoLC)007",
    "(ocolc)8",
    "(OCoLC)",
    "(OCoLC)ocm9",
    " (OCoLC)1",
    "(DLC)5",
    None,
]


@pytest.fixture(scope="module")
def shelves(tmp_path_factory) -> str:
    bib_number_pairs = [
        (1, 100),
        (1, 20),
        (3, 20),
        (4, 9),
        (4, 9),
        (4, 10),
        (5, 5),
        (PURGED_BIB, 10),
    ]
    return write_catalog(
        tmp_path_factory.mktemp("shelves"),
        bibs=[(bib_id,) for bib_id in range(1, 7)],
        control_numbers=[(bib_id, number(value)) for bib_id, value in bib_number_pairs],
        item_statuses=[(1, "In"), (WITHDRAWN, "Withdrawn")],
        item_records=COPIES,
        item_history=[
            event(7, LOST, 1, SINCE),
            event(7, LOST, 1, RECENT_TIMESTAMP),
            event(6, LOST, 1, SINCE - ONE_MICROSECOND),
            event(5, LOST, 1, RECENT_TIMESTAMP),
            event(10, LOST, WITHDRAWN, RECENT_TIMESTAMP),
            event(3, 2, 1, RECENT_TIMESTAMP),
        ],
    )


@pytest.fixture(scope="module")
def spellings(tmp_path_factory) -> str:
    catalog_dir = tmp_path_factory.mktemp("spellings")
    return write_catalog(
        catalog_dir, control_numbers=list(enumerate(CONTROL_NUMBER_VARIANTS))
    )


@pytest.mark.parametrize(
    ("step", "item_ids"),
    [
        (steps.catalog_scan, range(1, 14)),
        (steps.tenant_items, LOCATED_ITEM_IDS),
        (steps.eligible_items, [1, 2, 3, 4, 6, 7, 10]),
        (steps.items_with_bib, [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]),
        (steps.new_title_items, [1, 2]),
    ],
)
def test_step_returns_expected_items(spark, shelves, step, item_ids):
    assert collect_sorted_tuples(step(spark, shelves), "item_id") == [
        (item_id,) for item_id in item_ids
    ]


def test_recovered_items_returns_only_eligible_items_with_latest_recovery_time(
    spark, shelves
):
    assert collect_sorted_tuples(steps.recovered_items(spark, shelves)) == [
        (7, 101, 3, RECENT_TIMESTAMP)
    ]


def test_item_with_unknown_status_is_kept_with_null_status_name(spark, shelves):
    status_df = steps.with_item_status(spark, shelves).filter("item_id IN (1, 10, 13)")
    assert collect_sorted_tuples(status_df) == [
        (1, 1, "In"),
        (10, WITHDRAWN, "Withdrawn"),
        (13, UNKNOWN_STATUS, None),
    ]


def test_first_copy_at_is_computed_per_library_and_includes_ill_items(spark, shelves):
    first_copy_df = steps.with_first_copy(spark, shelves).filter("bib_id <= 2")
    expected = {
        1: SINCE,
        2: SINCE,
        3: SINCE,
        4: SINCE - ONE_MICROSECOND,
        5: OLD_TIMESTAMP,
        6: OLD_TIMESTAMP,
    }
    assert collect_sorted_tuples(first_copy_df, "item_id", "first_copy_at") == list(
        expected.items()
    )


def test_history_count_is_zero_for_items_without_history(spark, shelves):
    expected_counts = dict.fromkeys(range(1, 14), 0) | {3: 1, 5: 1, 6: 1, 7: 2, 10: 1}
    history_df = steps.with_history(spark, shelves)
    assert collect_sorted_tuples(history_df, "item_id", "history_count") == list(
        expected_counts.items()
    )


def test_ill_and_provisional_items_are_active(spark, shelves):
    flagged_df = steps.mark_terminal(spark, shelves)
    assert collect_sorted_tuples(
        flagged_df, "item_id", "is_terminal", "is_deleted", "is_active"
    ) == [
        (item_id, item_id == 10, item_id in (8, 9), item_id not in (8, 9, 10))
        for item_id in LOCATED_ITEM_IDS
    ]


def test_add_and_delete_windows_start_at_midnight_inclusive(spark, shelves):
    assert collect_sorted_tuples(steps.add_candidates(spark, shelves)) == [
        (101, 1),
        (101, 3),
    ]
    delete_candidates_df = steps.delete_candidates(spark, shelves)
    assert collect_sorted_tuples(delete_candidates_df) == [(101, 4), (101, PURGED_BIB)]


@pytest.mark.parametrize(
    ("step", "passing"),
    [
        (steps.prefix_like, ["(OCoLC)", "(OCoLC)007", "(OCoLC)ocm9", "(ocolc)8"]),
        (steps.prefix_folded, ["(OCoLC)007", "(OCoLC)ocm9", "(ocolc)8"]),
        (steps.numeric_suffix, ["(OCoLC)007", "(ocolc)8"]),
    ],
)
def test_step_returns_expected_control_numbers(spark, spellings, step, passing):
    assert collect_sorted_tuples(step(spark, spellings), "control_number") == [
        (value,) for value in passing
    ]


def test_canonicalization_strips_leading_zeros_and_normalizes_prefix(spark, spellings):
    suffix_df = steps.number_suffix(spark, spellings)
    assert collect_sorted_tuples(suffix_df, "bib_id", "suffix") == [
        (0, "007"),
        (1, "8"),
        (2, ""),
        (3, "ocm9"),
    ]
    assert collect_sorted_tuples(
        steps.parse_number(spark, spellings), "bib_id", "number"
    ) == [(0, 7), (1, 8)]
    assert collect_sorted_tuples(steps.canonical_number(spark, spellings)) == [
        (0, "(OCoLC)7"),
        (1, "(OCoLC)8"),
    ]


def test_min_control_number_compares_numerically_not_lexicographically(spark, shelves):
    min_number_df = steps.min_control_number(spark, shelves)
    assert collect_sorted_tuples(min_number_df) == [
        (1, 20),
        (3, 20),
        (4, 9),
        (5, 5),
        (PURGED_BIB, 10),
    ]


def test_control_number_shared_by_multiple_bibs_is_deduplicated(spark, shelves):
    assert collect_sorted_tuples(steps.with_control_numbers(spark, shelves)) == [
        (101, "ADD", 20, 1),
        (101, "ADD", 20, 3),
        (101, "DELETE", 9, 4),
        (101, "DELETE", 10, 4),
        (101, "DELETE", 10, PURGED_BIB),
    ]
    expected = [(101, "ADD", 20), (101, "DELETE", 9), (101, "DELETE", 10)]
    assert collect_sorted_tuples(steps.distinct_numbers(spark, shelves)) == expected


def test_feed_lines_have_empty_first_field_and_sort_lexicographically(spark, shelves):
    assert collect_sorted_tuples(steps.feed_projection(spark, shelves)) == [
        (101, "ADD", "", "(OCoLC)20"),
        (101, "DELETE", "", "(OCoLC)10"),
        (101, "DELETE", "", "(OCoLC)9"),
    ]
    assert collect_sorted_tuples(steps.sorted_feed(spark, shelves)) == [
        (101, "ADD", 1, ",(OCoLC)20"),
        (101, "DELETE", 1, ",(OCoLC)10"),
        (101, "DELETE", 2, ",(OCoLC)9"),
    ]
