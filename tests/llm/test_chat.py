"""Tests for reply tree path selection and the chat template round trip. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import spark_partition_id

from shelfsync.llm.chat import format_conversations, parse_and_digest
from shelfsync.llm.queries import chat_round_trip
from shelfsync.llm.reply_trees import select_best_paths, turns_to_messages
from shelfsync.llm.tasks.transcripts import SPECIAL_TOKENS
from shelfsync.operators.skew import HOT_KEY_SETTING
from shelfsync.storage.tables import create_small_df
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import (
    get_executed_plan,
    records,
    session_settings,
    collect_sorted_tuples,
)

MESSAGES_SCHEMA = "conv_id bigint, message_id int, parent_id int, score double, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256_hex(transcript),
        len(loss_text),
        sha256_hex(loss_text),
    )


def compute_expected_turns(rows: list[tuple], branches: int) -> list[tuple]:
    trees, turns = defaultdict(dict), []
    for conv_id, message_id, *message in rows:
        trees[conv_id][message_id] = message
    for conv_id, tree in trees.items():
        paths = [
            [leaf] for leaf in tree.keys() - {parent for parent, *_ in tree.values()}
        ]
        for path in paths:
            while (parent := tree[path[0]][0]) in tree:
                path.insert(0, parent)
        ranked_paths = sorted(
            (
                -sum(tree[node][1] for node in path) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        )
        for branch, (*_, path) in enumerate(ranked_paths[:branches], 1):
            turns += [
                (conv_id, branch, position, tree[node][3])
                for position, node in enumerate(path, 1)
            ]
    return sorted(turns)


def test_best_paths_match_reference_for_deep_and_wide_trees(spark):
    rng = random.Random(0)
    parent_fns = [
        lambda node: node - 1,
        lambda node: 0,
        rng.randrange,
        lambda node: max(node - 3, 0),
    ]
    rows = [
        (
            conv_id,
            node,
            parent_fn(node) if node else None,
            float(rng.randint(0, 3)),
            "user",
            f"{conv_id}/{node}",
        )
        for conv_id, parent_fn in enumerate(parent_fns)
        for node in range(33)
    ]
    with session_settings(spark, {HOT_KEY_SETTING: "20"}):
        result = select_best_paths(
            create_small_df(spark, rows, MESSAGES_SCHEMA), branches=3
        )
    assert collect_sorted_tuples(
        result, "conv_id", "branch", "position", "text"
    ) == compute_expected_turns(rows, 3)


def test_formats_conversation_with_edge_case_messages(spark):
    rows = [
        (1, 1, 77, None, "system", "Be kind."),
        (1, 2, 1, float("nan"), "user", "😀</s>\\"),
        (1, 3, 2, 1.0, "assistant", "worse"),
        (1, 4, 2, 2.0, "assistant", "[INST]"),
        (1, 4, 2, 0.5, "assistant", "a repeated id"),
        (1, 5, 4, 2.0, None, None),
        (1, 6, 7, 9.0, "user", "a cycle"),
        (1, 7, 6, 9.0, "user", "a cycle"),
        (1, 8, 7, 9.0, "user", "below a cycle"),
        (None, None, None, None, "assistant", None),
    ]
    result = format_conversations(
        with_conflicting_columns(create_small_df(spark, rows, MESSAGES_SCHEMA))
    )
    expected_text = r"<s>[SYS]Be kind.[/SYS][INST]😀<\/s>\\[/INST][REPLY][\INST]</s>[ROLE][SAYS][/ROLE]"
    assert collect_sorted_tuples(result) == [
        (None, 1, 0, 0.0, "<s>[REPLY]</s>", [{"begin": 10, "end": 10}]),
        (1, 1, 0, 1.0, expected_text, [{"begin": 50, "end": 57}]),
    ]


def test_arbitrary_text_and_roles_round_trip_across_multiple_parts(spark):
    rng = random.Random(0)
    fragments = [*SPECIAL_TOKENS, *"\\[<]>/s\n$😀", "INST]", "/s>"]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            rng.choice(["user", "assistant", "system", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for _ in range(250)
    ]
    turns_df = create_small_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    with session_settings(spark, {HOT_KEY_SETTING: "100"}):
        formatted = format_conversations(
            turns_to_messages(turns_df), turns_per_part=100
        )
    parts = records(formatted)
    assert len(parts) == 3 and sum(part["text"].count("<s>") for part in parts) == 1
    total_chars = sum(len(part["text"]) for part in parts)
    assert collect_sorted_tuples(
        parse_and_digest(formatted), *DIGEST_COLUMNS, "formatted_chars"
    ) == [(*digests(1, turns), total_chars)]


def test_texts_are_shuffled_once_even_when_shared_by_branches(spark):
    rows = [(1, 1, None, 0.0, "user", "question")]
    rows += [
        (1, 2, 1, 2.0, "assistant", "better"),
        (1, 3, 1, 1.0, "assistant", "worse"),
    ]
    result = parse_and_digest(
        format_conversations(create_small_df(spark, rows, MESSAGES_SCHEMA), branches=2)
    )
    assert get_executed_plan(result).count("Exchange") == 1
    assert collect_sorted_tuples(result, "branch", *DIGEST_COLUMNS) == [
        (branch, *digests(1, [("user", "question"), ("assistant", reply)]))
        for branch, reply in enumerate(["better", "worse"], 1)
    ]


def test_hot_conversation_is_spread_across_partitions_without_affecting_others(spark):
    rows = [(None, i, 0 if i else None, 0.0, "user", str(i)) for i in range(41)]
    rows += [(1, 0, None, 0.0, "user", "alone")]
    settings = {
        HOT_KEY_SETTING: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        formatted = format_conversations(
            create_small_df(spark, rows, MESSAGES_SCHEMA), branches=40
        )
        with_partition_id = formatted.withColumn("task", spark_partition_id())
        *hot_rows, regular_row = collect_sorted_tuples(
            with_partition_id, "conv_id", "branch", "text", "task"
        )
    assert regular_row[:3] == (1, 1, "<s>[INST]alone[/INST]")
    assert [row[:3] for row in hot_rows] == [
        (None, i, f"<s>[INST]0[/INST][INST]{i}[/INST]") for i in range(1, 41)
    ]
    assert len({partition_id for *_, partition_id in hot_rows}) >= 4


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = random_text(0, 300_000)
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [
        (1, 5, "user", "a"),
        (1, -2, None, None),
        (None, 0, "assistant", long_text),
    ]
    result = chat_round_trip(
        with_conflicting_columns(create_small_df(spark, rows, TURNS_SCHEMA))
    )
    assert collect_sorted_tuples(result, *DIGEST_COLUMNS) == [
        digests(None, [("assistant", long_text)]),
        digests(
            1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(chat_round_trip(create_small_df(spark, [], TURNS_SCHEMA))) == []
