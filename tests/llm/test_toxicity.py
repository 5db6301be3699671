"""Tests for linear-chain CRF marginals and for the toxicity tagger on unseen documents."""

import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from shelfsync.llm.queries import (
    is_held_out,
    read,
    toxicity_scores,
    train_toxicity_tagger,
)
from shelfsync.llm.tasks.crf import forward_backward
from shelfsync.llm.toxicity import ToxicityTagger, drop_toxic, score_toxicity
from shelfsync.storage.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    numbered,
    random_text,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The insults are made up for the test.
INSULTS = ["zorgwit", "zorgface", "quux vexwuzz"]


def brute_force_marginals(
    scores: list[float], coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    tags = np.array(list(product([0, 1], repeat=len(scores))))
    pairs = tags * np.roll(tags, 1, axis=1) * (np.arange(len(scores)) > 0)
    weights = np.exp(tags @ scores + coupling * pairs.sum(axis=1))
    return weights @ tags / weights.sum(), weights @ pairs / weights.sum()


@given(
    st.lists(st.lists(st.floats(-8, 8), max_size=8), min_size=1, max_size=3),
    st.floats(-6, 6),
)
@settings(deadline=None)
def test_marginals_match_brute_force(sequences, coupling):
    actual = forward_backward(
        np.concatenate(sequences), coupling, np.array(list(map(len, sequences)))
    )
    expected = np.hstack(
        [brute_force_marginals(scores, coupling) for scores in sequences]
    )
    assert np.allclose(actual, expected, atol=1e-8)


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        f"{random_text(i, 30)} {INSULTS[i % 3] * (i % 4 == 0)} {random_text(-i - 1000, 30)}"
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    # Add 100 near-duplicates of one toxic text. Their harmless words must not be learned as toxic.
    texts += [f"a rare harmless phrase, zorgwit, and copy {i}" for i in range(100)] + [
        None
    ]
    labels += [(i, 1) for i in range(400, 500)]
    labels += [(500, 0), (None, 1), (1, None), (0, 0), (999, 1)]
    return with_conflicting_columns(numbered(spark, texts)), create_small_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def tagger(training):
    return ToxicityTagger.fit(*training)


def test_spans_locate_toxic_words_by_code_point_offset(spark, tagger):
    texts = [
        "😀é bada “Zorgwit”! bada QUUX vexwuzz",
        "zorgface bada",
        "a rare harmless phrase",
    ]
    scored_rows = sorted(
        records(score_toxicity(numbered(spark, texts), tagger)), key=str
    )
    span_texts = [
        [text[span["begin"] : span["end"]] for span in row["spans"]]
        for text, row in zip(texts, scored_rows)
    ]
    assert span_texts == [["Zorgwit", "QUUX vexwuzz"], ["zorgface"], []]
    assert [row["score"] >= 0.5 for row in scored_rows] == [True, True, False]


def test_handles_edge_case_rows(spark, tagger):
    long_text = random_text(5000, 300_000)
    clean_rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (50, "twice"),
        (50, "twice"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (99, f"{long_text} zorgwit, zorgface")])
    )
    scores = collect_sorted_tuples(score_toxicity(docs_df, tagger), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if 0 <= score < 0.5] == [
        doc_id for doc_id, _ in clean_rows
    ]
    assert scores[1:3] == [(0, 0.0), (1, 0.0)] and 0.5 <= scores[-1][1] <= 1
    filtered_df = drop_toxic(docs_df, tagger)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and collect_sorted_tuples(filtered_df, "doc_id", "text") == clean_rows
    )
    assert score_toxicity(docs_df.limit(0), tagger).count() == 0


@pytest.mark.parametrize("condition", ["false", "toxic = 0", "toxic = 1"])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, training, condition):
    docs_df, labels_df = training
    tagger = ToxicityTagger.fit(docs_df, labels_df.filter(condition))
    assert (
        collect_sorted_tuples(score_toxicity(numbered(spark, INSULTS), tagger), "score")
        == [(0.0,)] * 3
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, sample_data):
    source = str(sample_data / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in query_duckdb(source, "FROM labels")
    }
    rows = collect_sorted_tuples(
        toxicity_scores(spark, source), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _ in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    # Recall is limited because about 1 in 12 toxic documents in the sample has no toxic word.
    assert true_positives > 0.88 * (true_positives + outcomes.count((1, 0)))
    assert true_positives > 0.95 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    flipped_label = when(is_held_out(5), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read(spark, sample, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read(spark, sample, "documents").write.parquet(str(tmp_path / "documents.parquet"))
    original_weights, retrained_weights = (
        train_toxicity_tagger(spark, source).weights for source in (sample, tmp_path)
    )
    assert all(map(np.array_equal, original_weights, retrained_weights))
