"""Test the add and delete rules with hand-written cases and invariants that hold for any catalog."""

from dataclasses import dataclass, field
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from shelfsync.plans.feeds import add_feed, add_feed_case_sensitive, delete_feed
from shelfsync.plans.steps import feed_projection
from shelfsync.policy import Policy
from shelfsync.sources.catalog import open_catalog
from tests.support import (
    DELETED,
    RECENT_TIMESTAMP,
    OLD_TIMESTAMP,
    PROVISIONAL,
    SINCE,
    event,
    make_item,
    collect_sorted_tuples,
    write_catalog,
)

HELD = {}
NEWLY_ARRIVED = {"first_available_at": RECENT_TIMESTAMP}
LOST = {"item_status": 7}
BORROWED = {"is_ill": True}
AT_OTHER_LIBRARY = {"branch_id": 1001}
LONG_DELETED = {"record_status": DELETED}
JUST_DELETED = {"record_status": DELETED, "record_status_at": RECENT_TIMESTAMP}


@dataclass
class TitleCase:
    """Test case for one bib: its copies, the first copy's status history, and the expected feeds."""

    copies: list[dict]
    feeds: str = ""
    history: list[tuple] = field(default_factory=list)
    exists: bool = True


TITLE_CASES = {
    "first copy": TitleCase([NEWLY_ARRIVED], "add"),
    "first copy exactly at the start": TitleCase(
        [{"first_available_at": SINCE}], "add"
    ),
    "unchanged": TitleCase([HELD]),
    "second copy": TitleCase([HELD, NEWLY_ARRIVED]),
    "first copy of a title that another library has": TitleCase(
        [AT_OTHER_LIBRARY, NEWLY_ARRIVED], "add"
    ),
    "borrowed copy": TitleCase([NEWLY_ARRIVED | BORROWED]),
    "copy that may be borrowed": TitleCase([NEWLY_ARRIVED | {"is_ill": None}]),
    "provisional record": TitleCase([NEWLY_ARRIVED | {"record_status": PROVISIONAL}]),
    "replacement for a deleted copy": TitleCase([LONG_DELETED, NEWLY_ARRIVED]),
    "two first copies": TitleCase([NEWLY_ARRIVED, NEWLY_ARRIVED], "add"),
    "tied for first with a borrowed copy": TitleCase(
        [NEWLY_ARRIVED | BORROWED, NEWLY_ARRIVED], "add"
    ),
    "second to a new borrowed copy": TitleCase(
        [BORROWED | {"first_available_at": SINCE}, NEWLY_ARRIVED]
    ),
    "first copy with a date": TitleCase(
        [{"first_available_at": None}, NEWLY_ARRIVED], "add"
    ),
    "owned by the library itself": TitleCase([NEWLY_ARRIVED | {"branch_id": 101}]),
    "recovered exactly at the start": TitleCase([HELD], "add", [(7, SINCE)]),
    "lost long ago and lent lately": TitleCase(
        [HELD], "", [(7, OLD_TIMESTAMP), (1, RECENT_TIMESTAMP)]
    ),
    "back from a disputed return": TitleCase([HELD], "", [(8, RECENT_TIMESTAMP)]),
    "found but not circulating": TitleCase(
        [{"item_status": 13}], "", [(10, RECENT_TIMESTAMP)]
    ),
    "new and already lost": TitleCase([NEWLY_ARRIVED | LOST], "add delete"),
    "deleted exactly at the start": TitleCase(
        [LONG_DELETED | {"record_status_at": SINCE}], "delete"
    ),
    "deleted before the period": TitleCase([LONG_DELETED]),
    "all out of use for long": TitleCase(
        [{"item_status": 11}, {"item_status": 20}], "delete"
    ),
    "long deleted but withdrawn": TitleCase(
        [LONG_DELETED | {"item_status": 11}], "delete"
    ),
    "one active copy left": TitleCase([LOST, HELD]),
    "one long deleted and one lost": TitleCase([LONG_DELETED, LOST]),
    "active only at another library": TitleCase(
        [JUST_DELETED, LOST, AT_OTHER_LIBRARY], "delete"
    ),
    "only a borrowed copy left": TitleCase([LOST, BORROWED]),
    "copy without item status left": TitleCase([JUST_DELETED, {"item_status": None}]),
    "copy without record status left": TitleCase(
        [JUST_DELETED, {"record_status": None}], "delete"
    ),
    "purged bib": TitleCase([NEWLY_ARRIVED | LOST], "delete", exists=False),
}


def sent(feed_df, tenant_id=101) -> list[str]:
    tenant_df = feed_df.filter(col("tenant_id") == tenant_id)
    return [
        number.removeprefix("(OCoLC)")
        for (number,) in collect_sorted_tuples(tenant_df, "feed_number")
    ]


@pytest.fixture(scope="module")
def worked_titles(tmp_path_factory):
    tables = {"bibs": [], "control_numbers": [], "item_records": [], "item_history": []}
    for bib_id, case in enumerate(TITLE_CASES.values()):
        copies = [make_item(bib_id, **overrides) for overrides in case.copies]
        tables["item_records"] += copies
        tables["item_history"] += [
            event(copies[0]["item_id"], old_status, 1, changed_at)
            for old_status, changed_at in case.history
        ]
        tables["control_numbers"].append((bib_id, f"(OCoLC){bib_id}"))
        tables["bibs"] += [(bib_id,)] if case.exists else []
    return write_catalog(tmp_path_factory.mktemp("titles"), **tables)


@pytest.mark.parametrize(
    ("operation", "feed"), [("add", add_feed), ("delete", delete_feed)]
)
def test_standalone_and_combined_feeds_match_title_cases(
    spark, worked_titles, operation, feed
):
    expected = sorted(
        name for name, case in TITLE_CASES.items() if operation in case.feeds
    )
    combined_df = feed_projection(spark, worked_titles).filter(
        col("operation") == operation.upper()
    )
    for result_df in (feed(spark, worked_titles), combined_df):
        assert (
            sorted(list(TITLE_CASES)[int(number)] for number in sent(result_df))
            == expected
        )


def test_add_sends_smallest_number_and_delete_sends_all(spark, tmp_path):
    numbers = ["(OCoLC)1000", "(ocolc)0900", "(OCoLC) 1000", "(OCoLC)ocm5", "(DLC)1"]
    source = write_catalog(
        tmp_path,
        bibs=[(1,)],
        item_records=[make_item(1, **NEWLY_ARRIVED | LOST)],
        control_numbers=[(1, number) for number in numbers],
    )
    assert sent(add_feed(spark, source)) == ["900"]
    assert sent(add_feed_case_sensitive(spark, source)) == ["1000"]
    assert sent(delete_feed(spark, source, policy=Policy(case_sensitive=True))) == [
        "1000",
        "900",
    ]


def test_shared_number_is_deduplicated_and_deleted_even_if_still_held(spark, tmp_path):
    source = write_catalog(
        tmp_path,
        bibs=[(1,), (2,), (3,)],
        item_records=[
            make_item(1, **NEWLY_ARRIVED),
            make_item(2, **NEWLY_ARRIVED),
            make_item(3, **LOST),
        ],
        control_numbers=[(1, "(OCoLC)7"), (2, "(OCoLC)007"), (3, "(OCoLC)+7")],
    )
    assert sent(add_feed(spark, source)) == sent(delete_feed(spark, source)) == ["7"]


@pytest.mark.parametrize(
    ("name", "case_sensitive", "expected"),
    [
        ("deleted ", False, ["1", "2"]),
        ("deleted ", True, ["2"]),
        ("Removed", False, ["2"]),
    ],
)
def test_deleted_status_is_looked_up_by_name(
    spark, tmp_path, name, case_sensitive, expected
):
    source = write_catalog(
        tmp_path,
        record_statuses=[(DELETED, name)],
        item_records=[make_item(1, **JUST_DELETED), make_item(2, **LOST)],
        control_numbers=[(1, "(OCoLC)1"), (2, "(OCoLC)2")],
    )
    policy = Policy(case_sensitive=case_sensitive)
    assert sent(delete_feed(spark, source, policy=policy)) == expected


def test_ambiguous_deleted_status_fails_job(spark, tmp_path):
    source = write_catalog(
        tmp_path,
        record_statuses=[(3, "Deleted"), (4, "DELETED")],
        item_records=[make_item(1)],
        control_numbers=[(1, "(OCoLC)1")],
    )
    with pytest.raises(Py4JJavaError, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        delete_feed(spark, source).collect()


@pytest.mark.parametrize("feed", [add_feed, delete_feed])
class TestAnyCatalog:
    def test_tenant_feed_matches_filtered_full_feed(self, spark, awkward, feed):
        expected = [
            row for row in collect_sorted_tuples(feed(spark, awkward)) if row[0] == 203
        ]
        assert (
            expected
            and collect_sorted_tuples(feed(spark, awkward, tenant_id=203)) == expected
        )

    def test_earlier_since_date_returns_superset(self, spark, awkward, feed):
        longer_lookback_df = feed(spark, awkward, since=date(2025, 1, 1))
        assert set(collect_sorted_tuples(feed(spark, awkward))) < set(
            collect_sorted_tuples(longer_lookback_df)
        )

    def test_since_ignores_time_of_day(self, spark, awkward, feed):
        afternoon_df = feed(spark, awkward, since=datetime(2025, 3, 10, 15, 30))
        assert collect_sorted_tuples(afternoon_df) == collect_sorted_tuples(
            feed(spark, awkward)
        )

    def test_duplicates_and_repartitioning_do_not_affect_output(
        self, spark, awkward, feed
    ):
        catalog = open_catalog(spark, awkward)
        history_df = catalog["item_history"]
        numbers_df = catalog["control_numbers"]
        modified_catalog = catalog.with_tables(
            item_history=history_df.union(history_df),
            control_numbers=numbers_df.union(numbers_df),
            item_records=catalog["item_records"].repartition(5),
        )
        assert collect_sorted_tuples(
            feed(spark, modified_catalog)
        ) == collect_sorted_tuples(feed(spark, catalog))
