"""Tests for the corpus pipeline stages, using synthetic documents with known outcomes."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shelfsync.llm.queries import PIECE_MODEL, read
from shelfsync.llm.vocabularies import resolve_tokenizer_path, read_vocabulary
from shelfsync.storage.scratch import materialize
from shelfsync.storage.tables import create_small_df
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_tuples

CLEAN_ROWS = [(i, random_text(i, 100), ["a", "b", None][i % 3]) for i in range(150)]
# The insult is made up for the test.
TOXIC_ROWS = [
    (i, f"{random_text(i, 40)} zorgwit {random_text(-i - 999, 40)}", "a")
    for i in range(200, 240)
]
EDGE_CASE_ROWS = [CLEAN_ROWS[3], (None, "no id", "a"), (300, None, "a"), (301, "", "b")]
EDGE_CASE_ROWS += [(302, random_text(302, 50_000), "long")]
DUPLICATE_ROWS = [
    (400, CLEAN_ROWS[0][1].upper(), "b"),
    (401, CLEAN_ROWS[1][1] + " and more", "a"),
]
ALL_ROWS = CLEAN_ROWS + TOXIC_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(documents(spark, ALL_ROWS)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in CLEAN_ROWS + TOXIC_ROWS]
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def run_stages(spark, docs_df, corpus_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, corpus_dir), name)
    return results


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df = read(spark, corpus, "documents")
    results = run_stages(spark, docs_df, corpus)
    assert all(df.dtypes == docs_df.dtypes for df in list(results.values())[:-1])
    id_counts = {
        name: Counter(doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id"))
        for name, df in results.items()
    }

    assert id_counts["toxicity"] == Counter(
        doc_id for doc_id, *_ in CLEAN_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS
    )
    assert id_counts["exact_dedup"] == id_counts["toxicity"] - Counter([0, 3, 300])
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([401])
    assert id_counts["mixing"].keys() == id_counts["near_dedup"].keys() - {301}
    assert id_counts["mixing"][302] == 1 and id_counts["mixing"][1] == 2
    assert id_counts["sentencepiece"] == id_counts["mixing"]

    processor = SentencePieceProcessor(
        model_proto=read_vocabulary(spark, resolve_tokenizer_path(PIECE_MODEL))
    )
    mixed_rows = collect_sorted_tuples(results["mixing"], "doc_id", "text")
    encoded_rows = collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus), "doc_id", "ids"
    )
    assert encoded_rows == [
        (doc_id, processor.encode(text)) for doc_id, text in mixed_rows
    ]


def test_all_stages_handle_empty_input(spark, corpus):
    results = run_stages(spark, read(spark, corpus, "documents").limit(0), corpus)
    assert [df.count() for df in results.values()] == [0] * 5
