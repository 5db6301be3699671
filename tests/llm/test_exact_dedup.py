"""Tests for exact deduplication."""

from pyspark.sql.functions import substring

from shelfsync.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shelfsync.llm.queries import exact_duplicate_groups, descending_doc_id_key
from shelfsync.llm.text import fold_ascii
from shelfsync.specs import build_spec_sql
from tests.llm.support import (
    documents,
    query_duckdb,
    numbered,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples

GROUP = ("doc_id", "keep_id", "group_size", "kept")


def test_job_matches_sql_spec(spark, sample):
    expected = query_duckdb(sample, build_spec_sql("exact_duplicate_groups"))
    assert_same_rows(records(exact_duplicate_groups(spark, sample)), expected)


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 300_000)
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (3, "b"), (None, "a"), (None, "c")]
    rows += [(4, long_text), (5, long_text), (6, long_text + ".")]
    result = find_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(result, *GROUP) == [
        (None, None, 1, True),
        (None, 3, 2, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (3, 3, 2, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
    ]


def test_case_folds_only_ascii_and_breaks_ties_by_stable_id(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    docs = documents(
        spark, [(min_id, "Straße"), (max_id, "sTRAßE"), (1, "Ä"), (2, "ä")]
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, fold_ascii, descending_doc_id_key()), *GROUP
    ) == [
        (min_id, max_id, 2, False),
        (1, 1, 1, True),
        (2, 2, 1, True),
        (max_id, max_id, 2, True),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = numbered(spark, ["a", "b", "a", "c", "b", "a"])
    result = find_exact_duplicates(
        docs, digest=lambda content: substring(content, 1, 0)
    )
    assert collect_sorted_tuples(result, "doc_id", "keep_id", "group_size") == [
        (0, 0, 3),
        (1, 1, 2),
        (2, 0, 3),
        (3, 3, 1),
        (4, 1, 2),
        (5, 0, 3),
    ]


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [
        (2, "a", "x"),
        (1, "a", "z"),
        (1, "a", "y"),
        (None, "b", None),
        (None, "b", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "source", "row") == [
        (None, "b", None, "extra"),
        (1, "a", "y", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
