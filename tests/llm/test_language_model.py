"""Tests for the Kneser-Ney model against a reference implementation of the textbook formulas."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfsync.llm.language_model import NgramModel, score_documents
from shelfsync.llm.queries import language_model_scores
from shelfsync.llm.tasks.hash_arrays import HashTableLayout
from shelfsync.specs import build_spec_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    numbered,
    random_words,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

START, END = "start", "end"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length], lower_order_counts = (
                self.estimate(Counter(counts.values())),
                Counter(),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.followers.items()
        }
        self.spare = {
            context: sum(
                self.discount(context, count) for count in token_counts.values()
            )
            for context, token_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [
            *[START] * (self.order - 1),
            *(text or "").encode().lower().split(),
            END,
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context][ngram[-1]]
        discounted_count = count - self.discount(context, count)
        return (
            discounted_count + self.spare[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def zipf_text(seed: int, length: int) -> str:
    weights = [1 / rank for rank in range(1, 1001)]
    return " ".join(
        random.Random(seed).choices(random_words(0, 1000), weights, k=length)
    )


TRAINING_TEXTS = [
    *(zipf_text(i, i % 40) for i in range(300)),
    *EDGE_CASE_TEXTS,
    *["same same same"] * 300,
]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    tokens = [*model.followers[()], b"unknown"]
    for context in [
        (START, START),
        (START, b"same"),
        (b"same", b"same"),
        (b"unknown", b"same"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_saved_model_matches_reference_on_edge_case_rows(spark, tmp_path, order):
    training_docs = with_conflicting_columns(numbered(spark, TRAINING_TEXTS))
    NgramModel.train(training_docs, order, tmp_path / "a model", shard_tokens=500)
    model = NgramModel.load(spark, tmp_path / "a model")
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, order)
    assert (
        model.discounts[0] == pytest.approx(reference.discounts[1]) != (0, 0.5, 1, 1.5)
    )

    texts = [
        *EDGE_CASE_TEXTS,
        *TRAINING_TEXTS[:30],
        "SAME same unknown same",
        zipf_text(999, 50_000),
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "same"), (99, "same")]
    scored = score_documents(with_conflicting_columns(documents(spark, rows)), model)
    assert collect_sorted_tuples(scored, "doc_id", "score") == [
        (doc_id, pytest.approx(reference.score(text))) for doc_id, text in rows
    ]


def test_job_matches_sql_spec_and_reference_and_outperforms_baseline(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in query_duckdb(sample, "FROM documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0}
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    rows_by_id = {
        row["doc_id"]: row for row in records(language_model_scores(spark, sample))
    }
    assert rows_by_id.keys() == texts.keys()
    held_out_ids = pa.table({"doc_id": list(held_out)})
    for expected in query_duckdb(
        sample, build_spec_sql("unigram_scores"), held_out_ids=held_out_ids
    ):
        row = rows_by_id[expected["doc_id"]]
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
        assert row["score"] == pytest.approx(reference.score(texts[row["doc_id"]]))
    assert (
        sum(
            rows_by_id[doc_id]["score"] - rows_by_id[doc_id]["base_score"]
            for doc_id in held_out
        )
        > 0
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = NgramModel.train(documents(spark, []))
    assert collect_sorted_tuples(score_documents(numbered(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert records(score_documents(documents(spark, []), model)) == []


@pytest.mark.parametrize("size", [0, 1, 17, 50_000])
@pytest.mark.parametrize("key_bits", [32, 64])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, size, key_bits
):
    table = HashTableLayout("test", 3, 2, key_bits)
    rng = np.random.default_rng(0)
    hashes, missing_hashes = np.sort(
        rng.integers(2**64, size=(2, size), dtype=np.uint64)
    )
    values = np.column_stack([rng.integers(1, 5, size), rng.integers(2**40, size=size)])
    for shard in range(table.shards):
        in_shard = table.shard_of(hashes) == shard
        table.write(
            tmp_path.as_uri(), shard, hashes[in_shard], list(values[in_shard].T)
        )
    assert (table.look_up(tmp_path, hashes[::-1]) == values[::-1]).all()
    assert not table.look_up(
        tmp_path, np.append(missing_hashes, np.uint64(2**64 - 1))
    ).any()
