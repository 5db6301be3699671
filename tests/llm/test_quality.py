"""Tests for quality metrics, filtering policies and rule ablations."""

import re

import pytest

from shelfsync.llm import quality
from shelfsync.llm.quality import BASE_POLICY, PROSE_POLICY, RULES, QualityPolicy
from shelfsync.llm.queries import quality_verdicts, read
from shelfsync.specs import build_spec_sql
from shelfsync.storage.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    numbered,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    records,
    collect_sorted_tuples,
)


def make_lines(template: str) -> str:
    return "\n".join(template.format(random_text(seed, 10)) for seed in range(10))


# Synthetic texts that each fail exactly one rule.
FAILING_TEXTS = {
    "too_short": random_text(1, 49),
    "repeated_phrases": f"{random_text(1, 26)} {random_text(2, 48)} {random_text(1, 26)}",
    "repeated_lines": make_lines("{}\nmenu"),
    "many_symbols": random_text(1, 100) + "#" * 11,
    "short_words": " ".join(word[1:3] for word in random_words(1, 60)),
    "long_words": " ".join(word * 4 for word in random_words(1, 60)),
    "few_letters": " ".join([*random_words(1, 79), *map(str, range(1000, 1021))]),
    "bullet_list": make_lines("• {}"),
    "cut_off_lines": make_lines("{}… "),
}
# Synthetic texts that are exactly at a rule's threshold.
PASSING_TEXTS = [
    random_text(1, 50),
    f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}",
    random_text(1, 100) + "#" * 10,
    " ".join([*random_words(1, 80), *map(str, range(1000, 1020))]),
]


def test_quality_verdicts_match_sql_spec(spark, sample):
    expected = query_duckdb(sample, build_spec_sql("quality_verdicts"))
    assert_same_rows(records(quality_verdicts(spark, sample)), expected)


def test_edge_case_metrics_match_sql_spec(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXTS.values(),
        "a b",
        "a a a",
        "a a a a",
        "x\n\n \n \nx\nx\r\n",
    ]
    docs_df = numbered(spark, [*texts, random_text(0, 100_000), "again " * 100_000])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = query_duckdb(tmp_path, build_spec_sql("text_measures"))
    assert_same_rows(
        records(quality.compute_quality_metrics(with_conflicting_columns(docs_df))),
        expected,
    )


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d\n<x> é😀\na b c d\n\n\nb c d"
    ledger_df = quality.build_ledger(
        documents(spark, [(None, None), (1, text), (1, text)])
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_sorted_tuples(ledger_df, *columns) == [
        (None, 0, 0, 0, 0, 0),
        *[(1, 13, 16, 2, 1, 11)] * 2,
    ]


def test_policies_and_ablations_require_only_stored_ledger(spark, tmp_path):
    texts = [*FAILING_TEXTS.values(), *PASSING_TEXTS, "#### only some words"]
    quality.build_ledger(numbered(spark, texts), tmp_path)
    ledger_df = read_table(spark, tmp_path)
    verdicts = collect_sorted_tuples(
        quality.apply_policy(ledger_df), "doc_id", "rejected_by"
    )
    assert [rejected_by for _, rejected_by in verdicts] == [
        *FAILING_TEXTS,
        *[""] * len(PASSING_TEXTS),
        "too_short,many_symbols,few_letters",
    ]

    failure_masks = [mask for (mask,) in collect_sorted_tuples(ledger_df, "failures")]

    def count_passing(rules) -> int:
        return sum(
            not mask & QualityPolicy(0, tuple(rules)).mask for mask in failure_masks
        )

    for policy in (BASE_POLICY, PROSE_POLICY):
        assert quality.apply_policy(ledger_df, policy).filter(
            "kept"
        ).count() == count_passing(policy.rules)
        actual = collect_sorted_tuples(
            quality.compute_rule_ablation(ledger_df, policy),
            "rule",
            "enforced",
            "decisive_docs",
        )
        assert actual == [
            (
                name,
                name in policy.rules,
                abs(
                    count_passing({*policy.rules} ^ {name})
                    - count_passing(policy.rules)
                ),
            )
            for name in sorted(rule.name for rule in RULES)
        ]


def test_metrics_plan_avoids_udfs_and_shuffles_and_splits_text_once(spark, sample):
    plan = get_executed_plan(
        quality.compute_quality_metrics(read(spark, sample, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("array_remove(split(") == 1


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="too_loud"):
        QualityPolicy(3, ("too_short", "too_loud"))


def test_empty_input_returns_no_rows(spark):
    ledger_df = quality.build_ledger(documents(spark, []))
    assert (
        quality.apply_policy(ledger_df).count()
        == quality.compute_rule_ablation(ledger_df).count()
        == 0
    )
