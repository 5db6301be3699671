"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Spark counts every n-gram in the training texts, with one shuffle for the vocabulary and one per
n-gram length. Each block of text is pre-aggregated before the shuffle, and n-grams are hash
partitioned into shards, so frequent words and phrases cause no skew. The task that reduces a shard
writes it as sorted hash arrays and emits partial counts for the next lower order.

Scoring needs no shuffle because workers memory-map the shards. A model on a mounted file system is
mapped in place. From any other storage, Spark first copies it to each executor's local disk.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from shelfsync.llm.tasks import ngrams
from shelfsync.llm.tasks.blocks import iter_blocks
from shelfsync.llm.tasks.hash_arrays import HashTableLayout
from shelfsync.llm.text import or_empty, apply_block_udf
from shelfsync.session import get_shuffle_partitions
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder
from shelfsync.storage.tables import VersionStore

_METADATA_FILE = "model.json"
_BLOCK_BYTES = 6 * 1024 * 1024
_SUMMARY_FIELDS = 7
# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """A persisted n-gram model.

    Tokens are words with ASCII letters lowercased, plus one end-of-text token per text.

    Attributes:
        folder: The version folder that contains the model.
        name: The unique suffix of the model's two shard folders.
        word_shards: The number of shards for the vocabulary and for the unigrams.
        gram_shards: The number of shards for each higher n-gram order.
        summaries: Statistics for the vocabulary and then each n-gram length: the number of distinct
            entries, their total count, and the number of entries with count 1, 2, 3 and 4.
    """

    folder: SharedPath
    name: str
    word_shards: int
    gram_shards: int
    summaries: Sequence[Sequence[int]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        model_dir: Location | None = None,
        shard_tokens: int = 750_000,
    ) -> NgramModel:
        """Count all n-grams in the full ``text`` of every row and save the model as a new version.

        A null or empty text contributes only the end-of-text token, and duplicate rows each count.
        Other columns are ignored. A model trained on an empty table has an empty vocabulary and
        assigns probability 1 to every token.

        Args:
            docs: The training texts, which are scanned twice.
            order: The maximum n-gram length.
            model_dir: Where to save the model. Defaults to scratch space.
            shard_tokens: The number of training tokens per shard. Only bounds task memory.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        spark, name = docs.sparkSession, uuid.uuid4().hex
        texts = docs.select(make_valid_utf8(or_empty("text")).alias("text"))
        word_shards = get_shuffle_partitions(spark)
        with VersionStore(
            resolve_output_folder(spark, model_dir, "language-model")
        ).writing() as folder:
            word_folder, gram_folder = _shard_folders(folder, name)
            vocabulary = _build_table_layout(order, word_shards, 1).vocabulary
            partial_counts = _map_partial_counts(
                texts, partial(ngrams.count_words, vocabulary)
            )
            write_shard = partial(ngrams.store_words, vocabulary, word_folder.uri)
            summaries = _collect_summaries(
                _reduce_shards(partial_counts, word_shards, write_shard)
            )

            gram_shards = max(math.ceil(summaries[0][1] / shard_tokens), word_shards)
            layout = _build_table_layout(order, word_shards, gram_shards)
            partial_counts = _map_partial_counts(
                texts,
                partial(ngrams.count_grams, layout, _distribute_folder(word_folder)),
            )
            for length in range(order, 0, -1):
                write_shard = partial(
                    ngrams.store_grams, layout, gram_folder.uri, length
                )
                partial_counts = _reduce_shards(
                    partial_counts, layout.grams[length - 1].shards, write_shard
                )
            metadata = {
                "name": name,
                "word_shards": word_shards,
                "gram_shards": gram_shards,
                "summaries": summaries + _collect_summaries(partial_counts),
            }
            (folder / _METADATA_FILE).create(json.dumps(metadata).encode())
        return cls(folder, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: Location) -> NgramModel:
        """Load the latest complete model version from ``model_dir``."""
        folder = VersionStore(SharedPath(spark, model_dir)).latest()
        return cls(folder, **json.loads((folder / _METADATA_FILE).read_bytes()))

    @property
    def order(self) -> int:
        return len(self.summaries) - 1

    @property
    def distinct_tokens(self) -> int:
        return self.summaries[0][0]

    @property
    def training_tokens(self) -> int:
        return self.summaries[0][1]

    @property
    def discounts(self) -> list[tuple[float, ...]]:
        """The discounts for counts of 0, 1, 2 and 3+, per n-gram length."""
        return [_estimate_discounts(summary[2:]) for summary in self.summaries[1:]]

    def assess(self, text: Column | str, pseudo_count: float = 0.1) -> Column:
        """Score a text as a struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the text. ``base_score`` is its log10 probability
        under a unigram model with additive smoothing by ``pseudo_count``. All out-of-vocabulary
        words are treated as the same token.
        """
        distinct, total, singletons, doubletons, *_ = self.summaries[1]
        smoothed_total = self.training_tokens + pseudo_count * (
            self.distinct_tokens + 1
        )
        score_fn = partial(
            ngrams.score,
            _build_table_layout(self.order, self.word_shards, self.gram_shards),
            *map(_distribute_folder, _shard_folders(self.folder, self.name)),
            np.array(self.discounts),
            np.array(
                [0, total, singletons, doubletons, distinct - singletons - doubletons]
            ),
            (pseudo_count, smoothed_total),
        )
        return_schema = (
            "n_tokens bigint, n_known bigint, base_score double, score double"
        )
        return apply_block_udf(text, score_fn, return_schema, _BLOCK_BYTES)


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return each row's ``doc_id``, the fields of ``NgramModel.assess``, and its ``perplexity``.

    Every input row produces one output row, including duplicates and rows with a null ``doc_id``.
    A null or empty text is scored as a single end-of-text token, and long texts are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _build_table_layout(
    order: int, word_shards: int, gram_shards: int
) -> ngrams.TableLayout:
    """Build the table layouts. Words keep all 64 hash bits since known-word counts are reported."""
    gram_layouts = (
        HashTableLayout(
            f"{length}-grams",
            gram_shards if length > 1 else word_shards,
            ngrams.NUM_COUNT_COLUMNS,
            32,
        )
        for length in range(1, order + 1)
    )
    return ngrams.TableLayout(
        HashTableLayout("words", word_shards, 2, 64), tuple(gram_layouts)
    )


def _shard_folders(folder: SharedPath, name: str) -> tuple[SharedPath, SharedPath]:
    """Return the vocabulary and n-gram shard folders.

    Executors look up distributed folders by basename alone, so it must be unique to the model.
    """
    return folder / f"words-{name}", folder / f"grams-{name}"


def _distribute_folder(folder: SharedPath) -> Callable[[], str]:
    """Make a fully written shard folder available to tasks and return its local path resolver."""
    parsed_uri = urlsplit(folder.uri)
    if parsed_uri.scheme == "file":
        return partial(unquote, parsed_uri.path)
    folder.spark.sparkContext.addFile(folder.uri, recursive=True)
    return partial(SparkFiles.get, parsed_uri.path.rpartition("/")[2])


def _map_partial_counts(texts: DataFrame, count_fn: Callable) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_fn(iter_blocks((batch["text"] for batch in batches), _BLOCK_BYTES))

    return texts.mapInArrow(count_partition, ngrams.PARTIAL_COUNTS_SCHEMA)


def _reduce_shards(
    partial_counts: DataFrame, num_shards: int, write_shard: Callable
) -> DataFrame:
    """Run ``write_shard`` for every shard, including empty ones, so that no file is missing."""

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return ngrams.reduce_shard(write_shard, key[0].as_py(), batches)

    all_shards = partial_counts.sparkSession.range(num_shards).select(
        col("id").cast("int").alias("shard")
    )
    return (
        partial_counts.withColumn("shard", col("shard") % num_shards)
        .unionByName(all_shards, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(reduce_group, ngrams.PARTIAL_COUNTS_SCHEMA)
    )


def _collect_summaries(shard_results: DataFrame) -> list[list[int]]:
    """Aggregate the shard summaries into one per n-gram length, in ascending order."""
    length, *counts = (col("summary")[i] for i in range(_SUMMARY_FIELDS))
    totals = shard_results.groupBy(length).agg(*map(F.sum, counts)).collect()
    return [list(row[1:]) for row in sorted(totals)]


def _estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate Chen and Goodman's discounts from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = [
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else _FALLBACK_DISCOUNTS
