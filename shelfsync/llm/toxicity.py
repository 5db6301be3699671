"""Toxicity scoring and toxic span detection with a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from shelfsync.llm.crf_training import fit_crf, tag_words
from shelfsync.llm.tasks import crf
from shelfsync.llm.tasks.blocks import TokenizedBlock, iter_blocks
from shelfsync.llm.text import or_empty, apply_block_udf
from shelfsync.storage.scratch import materialized

_BLOCK_BYTES = 256 * 1024
_ASSESSMENT_SCHEMA = (
    "score double, spans array<struct<begin: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF toxicity model. Its size is bounded, and it uses only the text as input."""

    weights: crf.CrfWeights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_class: int = 4_000,
        bytes_per_class: int = 12 * 1024 * 1024,
        epochs: int = 3,
    ) -> ToxicityTagger:
        """Train on a bounded, deterministic sample of untruncated labelled documents.

        Word-level tags are derived from the document labels, and the CRF is fitted to those tags.

        Labels with a null in either column or no matching document are ignored. A document with
        conflicting labels is treated as toxic, and identical texts are deduplicated. If no word is
        associated with the toxic class (e.g. a class is missing or an input is empty), every text
        scores close to 0.

        Args:
            docs: Documents with ``doc_id`` and ``text``.
            labels: Labels with ``doc_id`` and ``toxic`` (0 or 1).
            docs_per_class: Maximum number of documents to sample per class.
            bytes_per_class: Maximum bytes of text to sample per class.
            epochs: Minimum number of passes over the sample.
        """
        tokens, is_toxic = _tokenize_sample(
            _sample_training_data(docs, labels, docs_per_class, bytes_per_class)
        )
        pa.default_memory_pool().release_unused()
        return cls(fit_crf(tokens, tag_words(tokens, is_toxic), epochs))

    def assess(self, text: Column | str, span_threshold: float = 0.5) -> Column:
        """Return a struct column with the toxicity ``score`` (0 to 1) and the toxic ``spans``.

        The forward-backward algorithm computes each word's marginal probability p of being toxic.
        A span is a run of consecutive words at or above the threshold. It holds ``begin`` and
        exclusive ``end`` offsets in code points, and its maximum ``probability``.

        The marginals are combined as 1 - product of (1 - p^2), which increases with each likely
        toxic word and suppresses low probabilities. The resulting odds are divided by
        1 + words / 100, because longer texts have more chances of a false positive. A few
        high-confidence words still outweigh this length penalty. Null or empty text scores 0.
        """
        return apply_block_udf(
            text, partial(crf.tag, self.weights, span_threshold), _ASSESSMENT_SCHEMA
        )


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Score each document's full text without a shuffle, returning ``doc_id``, ``score``, ``spans``.

    Produces one output row per input row, including duplicates and rows with a null ``doc_id``.
    Other columns are ignored, and empty input produces no rows.
    """
    return docs.select("doc_id", tagger.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Null and empty texts are kept."""
    return docs.filter(tagger.assess("text")["score"] < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Sample distinct ``(text, toxic)`` rows in hash order, picking IDs first to avoid shuffling text."""
    labelled_ids = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    toxic_ids, clean_ids = (
        labelled_ids.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
        for label in (True, False)
    )
    text = make_valid_utf8(or_empty("text"))
    # Safe to broadcast: each class is limited to max_docs rows.
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(toxic_ids.union(clean_ids)), "doc_id"
    )
    hashed_docs = sampled_docs.select(
        xxhash64(text, "toxic").alias("lot"),
        "toxic",
        octet_length(text).alias("size"),
        text.alias("text"),
    )
    with materialized(hashed_docs, "labelled-sample") as candidates:
        remaining_bytes = {True: max_bytes, False: max_bytes}
        selected_hashes = []
        for doc_hash, label, size in (
            candidates.drop("text").distinct().orderBy("lot").take(2 * max_docs)
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_hashes.append(str(doc_hash))
        is_selected = expr(f"lot IN ({', '.join(selected_hashes) or 'NULL'})")
        return candidates.filter(is_selected).distinct().orderBy("lot").toArrow()


def _tokenize_sample(sample: pa.Table) -> tuple[TokenizedBlock, np.ndarray]:
    """Return the sample's tokens, encoded with a shared vocabulary, and its labels.

    Tokenizes in small blocks to limit memory usage.
    """
    blocks = list(iter_blocks(sample["text"].chunks, _BLOCK_BYTES)) or [
        pa.array([], pa.string())
    ]
    word_to_id, token_ids, token_counts = {}, [], []
    for block in blocks:
        tokens, *_ = crf.tokenize(block)
        global_ids = [
            word_to_id.setdefault(word, len(word_to_id))
            for word in tokens.distinct.to_pylist()
        ]
        token_ids.append(np.array(global_ids, np.int32)[tokens.index])
        token_counts.append(tokens.per_text)
    vocabulary = pa.array(list(word_to_id), pa.string())
    return (
        TokenizedBlock(vocabulary, *map(np.concatenate, (token_ids, token_counts))),
        sample["toxic"].to_numpy(),
    )
