"""Tests for source targets, entropy-balanced sampling rates and rounding to copy counts."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from shelfsync.llm import mixing
from shelfsync.llm.mixing import MixConfig, mix_documents, named_weights, plan_mix
from shelfsync.llm.queries import DEFAULT_MIX_CONFIG, read, source_mix
from shelfsync.session import SHUFFLE_PARTITIONS
from shelfsync.storage.tables import create_small_df
from tests.llm.support import (
    documents,
    query_duckdb,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    records,
    session_settings,
    collect_sorted_tuples,
)


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate 150% of the total size across sources using the repeating weights 5, 2, 1.

    Each source is capped at twice its size, and the excess is redistributed to the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in shares if shares[name] > 2 * sizes[name]]
        ):
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(plan: list[dict], rows: list[tuple]) -> None:
    expected = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in plan
    ) == Counter(expected)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in compute_expected_targets(sizes).items():
        source_rows = by_source[name]
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[name],
                pytest.approx(target),
            )
            assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
            assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
        rounding_error = abs(sum(row["taken"] for row in source_rows) - target)
        assert rounding_error <= max(row["size"] for row in source_rows) / 2 + 1e-6


def test_source_mix_meets_targets_without_udfs_and_is_deterministic(
    spark, sample, monkeypatch
):
    plan_df = source_mix(spark, sample)
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in query_duckdb(sample, "FROM documents")
    ]
    assert_meets_targets(records(plan_df), rows)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(plan_df)
    )

    # Rerun with different partitioning and too many sources to broadcast.
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 3)
    with session_settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        rerun_rows = collect_sorted_tuples(
            plan_mix(
                read(spark, sample, "documents").repartition(5), DEFAULT_MIX_CONFIG
            )
        )
    assert rerun_rows == collect_sorted_tuples(plan_df)


def test_handles_edge_case_rows(spark):
    sources = ["b", "B", "", None, "é", "\uffff", "😀", "a"]
    rows = [(i, random_text(i, 1 + i % 17), sources[i % 8]) for i in range(160)]
    rows += [
        *[rows[0]] * 2500,
        (None, "no id", "a"),
        (900, None, "mute"),
        (901, " ", "b"),
    ]
    rows += [(902, random_text(0, 100_000), "huge")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan = records(plan_mix(docs_df, DEFAULT_MIX_CONFIG))
    assert_meets_targets(plan, rows)

    mixed_df = mix_documents(docs_df, DEFAULT_MIX_CONFIG)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    actual = collect_sorted_tuples(mixed_df, "doc_id", "text", "source")
    assert Counter(doc_id for doc_id, *_ in actual) == expected_counts and set(
        actual
    ) <= set(rows)


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            "",
            "ab"[i % 2],
            rng.randint(1, 50),
            rng.uniform(0.1, 3),
            rng.random() < 0.3,
        )
        for i in range(400)
    ]
    schema = "doc_id bigint, text string, source string, tokens int, grade double, is_new boolean"
    return create_small_df(spark, rows, schema)


def test_rates_are_exponential_tilt_of_prior_and_satisfy_constraints(graded):
    config = MixConfig(
        named_weights({"a": 3, "b": 1}),
        max_repeats=2,
        size=col("tokens"),
        prior=col("grade"),
        means=[(col("is_new"), 0.4)],
    )
    plan = records(plan_mix(graded, config).join(graded.drop("source"), "doc_id"))

    def sum_weighted_tokens(rows) -> float:
        return sum(row["rate"] * row["size"] for row in rows)

    total = sum(row["tokens"] for row in plan)
    assert sum_weighted_tokens(plan) == pytest.approx(total)
    assert sum_weighted_tokens(
        row for row in plan if row["source"] == "a"
    ) == pytest.approx(0.75 * total)
    assert sum_weighted_tokens(row for row in plan if row["is_new"]) == pytest.approx(
        0.4 * total
    )

    assert max(row["rate"] for row in plan) == 2
    tilts = {}
    for row in (row for row in plan if row["rate"] < 2):
        tilt = row["rate"] / row["grade"]
        assert tilt == pytest.approx(
            tilts.setdefault((row["source"], row["is_new"]), tilt)
        )
    tilt_ratios = [tilts[source, True] / tilts[source, False] for source in "ab"]
    assert tilt_ratios[0] == pytest.approx(tilt_ratios[1])


def test_rejects_infeasible_config(graded):
    means = [(col("is_new"), 1.5)]
    config = MixConfig(
        named_weights({}, 1), size=col("tokens"), means=means, max_iterations=2
    )
    with pytest.raises(ValueError, match="No rates meet"):
        plan_mix(graded, config)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), DEFAULT_MIX_CONFIG).count() == 0
