"""Tests for how a feed replay is partitioned, and that partitioning does not affect its output."""

import re
from datetime import date, datetime

import pytest

from shelfsync.operators.replay import replay_title_changes
from shelfsync.operators.skew import HOT_KEY_SETTING
from shelfsync.plans.retrospect import feed_replay
from shelfsync.policy import DEFAULT_POLICY
from shelfsync.session import TASK_ROWS_SETTING
from shelfsync.sources.catalog import open_catalog
from tests.support import (
    assert_matches_spec,
    event,
    get_executed_plan,
    make_item,
    number,
    sent,
    session_settings,
    collect_sorted_tuples,
)

FIRST, LAST = date(2025, 3, 1), date(2025, 3, 11)


def test_partitions_scale_with_items_and_rows_do_not_scale_with_run_dates(
    spark, catalog
):
    source = open_catalog(
        spark, catalog([make_item(bib, item_status=7) for bib in range(400)])
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        changes_df = replay_title_changes(source, FIRST, LAST, DEFAULT_POLICY)
    plan = get_executed_plan(changes_df)
    for key_pattern in (r"item_id#\w+", r"tenant_id#\w+, bib_id#\w+"):
        assert (
            max(
                map(int, re.findall(rf"hashpartitioning\({key_pattern}, (\d+)\)", plan))
            )
            >= 40
        )
    assert not re.search(r"Aggregate\(keys=\[[^\]]*is_terminal", plan)
    assert collect_sorted_tuples(changes_df, "bib_id", "from_run", "to_run") == [
        (bib, FIRST, LAST) for bib in range(400)
    ]


def test_shared_number_is_sent_once_per_run_despite_nulls_and_duplicates(
    spark, catalog
):
    arrival_day_by_bib = {1: 2, 2: 2, 3: 3, 4: 9}
    items = [
        make_item(bib, first_available_at=datetime(2025, 3, day))
        for bib, day in arrival_day_by_bib.items()
    ]
    items += [
        make_item(None),
        make_item(1, first_available_at=None, item_status=None, record_status=None),
    ]
    items += [make_item(5), make_item(5, item_status=7), make_item(5, item_id=5)]
    recovery_event = event(5, 7, 1, datetime(2025, 3, 5))
    source = catalog(
        items,
        {bib: [1] for bib in range(1, 6)},
        item_history=[
            recovery_event,
            recovery_event,
            event(None, 7, 1, datetime(2025, 3, 8)),
        ],
        feed_archive=[sent(3, 1), sent(3, 1), sent(4, 1, "DELETE"), sent(8, 1)],
    )
    assert collect_sorted_tuples(
        feed_replay(spark, source, first_run=FIRST, last_run=LAST)
    ) == [
        (date(2025, 3, day), 101, "ADD", number(1), day == 3)
        for day in (2, 3, 4, 5, 6, 7, 9, 10, 11)
    ]


@pytest.mark.parametrize("listed_keys", [0, 2_000])
def test_merging_items_of_hot_bibs_preserves_output(
    spark, awkward, monkeypatch, listed_keys
):
    monkeypatch.setattr("shelfsync.operators.skew.MAX_LISTED_KEYS", listed_keys)
    with session_settings(spark, {HOT_KEY_SETTING: "4"}):
        assert_matches_spec(feed_replay(spark, awkward), "feed_replay", awkward)
