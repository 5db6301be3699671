"""Token counting with a cache keyed by content digest, so the same content is not encoded twice."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import partial
from importlib.metadata import version

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    trim,
)
from pyspark.sql.types import StructType

from shelfsync.llm.rows import fetch_rows_by_key, row_key
from shelfsync.llm.tasks.tokens import count_by_word, count_whole
from shelfsync.llm.text import WHITE_SPACE, or_empty, apply_block_udf, sha256
from shelfsync.llm.vocabularies import read_vocabulary
from shelfsync.operators.skew import join_salted
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder, materialize, materialized
from shelfsync.storage.tables import VersionStore, create_empty_df

# Maps a tokenizer file extension to the library that loads it.
_LIBRARY_BY_EXTENSION = {"json": "tokenizers", "model": "sentencepiece"}


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer and the library that runs it. Special tokens are not added.

    Attributes:
        library: ``tokenizers`` or ``sentencepiece``.
        model: The contents of the tokenizer file.
        drops_white_space: Set this only if the tokenizer splits on all ASCII whitespace and emits
            no tokens for it. Texts that differ only in whitespace then share one cache entry, and
            frequent words are encoded once per task.
    """

    library: str
    model: bytes = field(repr=False)
    drops_white_space: bool = False

    @classmethod
    def load(
        cls, spark: SparkSession, path: Location, drops_white_space: bool = False
    ) -> Tokenizer:
        extension = str(path).rpartition(".")[2]
        if extension not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
        return cls(
            _LIBRARY_BY_EXTENSION[extension],
            read_vocabulary(spark, path),
            drops_white_space,
        )

    @property
    def digest(self) -> str:
        """A cache key covering everything that could affect token counts or normalization."""
        config = f"{self.library} {version(self.library)} {self.drops_white_space}\n"
        return hashlib.sha256(config.encode() + self.model).hexdigest()

    def normalize(self, text: Column | str) -> Column:
        """Normalize the text without changing its token count."""
        if not self.drops_white_space:
            return or_empty(text)
        irregular_whitespace_pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
        return trim(regexp_replace(or_empty(text), irregular_whitespace_pattern, " "))

    def count(self, text: Column | str) -> Column:
        count_fn = count_by_word if self.drops_white_space else count_whole
        result = apply_block_udf(
            text, partial(count_fn, self.library, self.model), "n_tokens bigint"
        )
        return result["n_tokens"]


class TokenCountCache:
    """An append-only cache of token counts, keyed by tokenizer digest and content digest.

    Appends are atomic. Concurrent runs may share the folder; at worst they both encode and append
    the same content.
    """

    SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"

    def __init__(self, folder: SharedPath):
        self._spark = folder.spark
        self._versions = VersionStore(folder)

    def entries(self) -> DataFrame:
        paths = [str(version) for version in self._versions.current()]
        if not paths:
            return create_empty_df(self._spark, StructType.fromDDL(self.SCHEMA))
        return self._spark.read.schema(self.SCHEMA).parquet(*paths)

    def counts(self, tokenizer: Tokenizer) -> DataFrame:
        """Return the deduplicated counts for one tokenizer.

        Each file holds entries for a single tokenizer, so other tokenizers' files are skipped.
        """
        entries_df = self.entries().filter(col("tokenizer_digest") == tokenizer.digest)
        return entries_df.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def append(self, counts_df: DataFrame, tokenizer: Tokenizer) -> None:
        entries_df = counts_df.withColumn("tokenizer_digest", lit(tokenizer.digest))
        with self._versions.writing(increment=True) as folder:
            entries_df.write.parquet(str(folder))


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache_dir: Location | None = None
) -> DataFrame:
    """Count the tokens in each full text, encoding one text per uncached content digest.

    A run over a fully cached corpus scans the texts once and shuffles only digests.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Null text is treated as empty. Other columns are ignored, and empty input returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        tokenizer: The tokenizer used to count tokens.
        cache_dir: The ``TokenCountCache`` folder. If omitted, the run starts with an empty cache.

    Returns:
        A DataFrame with ``doc_id``, ``n_bytes`` (the UTF-8 size of the text) and ``n_tokens``.
    """
    cache = TokenCountCache(
        resolve_output_folder(docs.sparkSession, cache_dir, "token-counts")
    )
    texts_df = docs.select(row_key().alias("row"), or_empty("text").alias("text"))
    digests_df = materialize(
        texts_df.select(
            "row",
            octet_length("text").cast("long").alias("n_bytes"),
            sha256(tokenizer.normalize("text")).alias("content_digest"),
            monotonically_increasing_id().alias("row_no"),
        ),
        "digests",
    )
    distinct_digests_df = digests_df.groupBy("content_digest").agg(
        F.min("row").alias("row")
    )
    uncached_df = distinct_digests_df.join(
        cache.counts(tokenizer), "content_digest", "left_anti"
    )
    with materialized(uncached_df, "misses") as misses_df:
        if not misses_df.isEmpty():
            n_tokens = tokenizer.count("text").alias("n_tokens")
            cache.append(
                fetch_rows_by_key(texts_df, misses_df).select(
                    "content_digest", n_tokens
                ),
                tokenizer,
            )
    counts_df = join_salted(
        digests_df, cache.counts(tokenizer), "content_digest", "row_no"
    )
    return counts_df.select(col("row.id").alias("doc_id"), "n_bytes", "n_tokens")
