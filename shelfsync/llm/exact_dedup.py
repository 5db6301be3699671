"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from shelfsync.llm.rows import fetch_rows_by_key, select_canonical_documents, row_key
from shelfsync.llm.text import or_empty, sha256
from shelfsync.operators.skew import join_salted
from shelfsync.storage.scratch import materialize, materialized

type Transform = Callable[[Column], Column]

_HASH_BYTES = 16


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Transform = or_empty,
    stable_id: Column | str = "doc_id",
    digest: Transform = sha256,
) -> DataFrame:
    """Group documents with identical normalized text and select a canonical document per group.

    Grouping uses digests only. A text is re-read only if another document has the same hash, and is
    then compared with a single representative. As a result, hash collisions never merge different
    documents, and groups of any size are distributed across all tasks.

    Null text is treated as empty. Rows with the same ``doc_id`` and text count as one document and
    produce one result row. Null stable ids sort last, and ties are broken by smallest ``doc_id``.
    Other columns are ignored, and empty input produces no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        normalize: Normalizes the texts, of any length, before they are compared.
        stable_id: Ordering key. The document with the smallest value in each group is kept.
        digest: Computes a binary digest of the normalized text. Its first 128 bits are the hash.

    Returns:
        One row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    return _group_duplicates(docs, normalize, stable_id, digest).select(
        col("row.id").alias("doc_id"),
        col("keeper.id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Transform = or_empty, stable_id: Column | str = "doc_id"
) -> DataFrame:
    """Return each document that ``find_exact_duplicates`` keeps, once and with all its columns."""
    return select_canonical_documents(
        docs, _group_duplicates(docs, normalize, stable_id, sha256)
    )


def _group_duplicates(
    docs: DataFrame, normalize: Transform, stable_id: Column | str, digest: Transform
) -> DataFrame:
    content = normalize(or_empty("text")).cast("binary")
    stable_id_col = col(stable_id) if isinstance(stable_id, str) else stable_id
    rank = struct(stable_id_col.isNull().alias("is_null"), stable_id_col.alias("value"))
    digests = materialize(
        docs.groupBy(row_key().alias("row"), digest(content).alias("digest")).agg(
            F.min(rank).alias("rank")
        ),
        "digests",
    )
    hashed = digests.select(
        "row", "rank", substring("digest", 1, _HASH_BYTES).alias("hash")
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = materialize(
        join_salted(hashed, duplicate_hashes, "hash", "row"), "suspects"
    )

    texts = fetch_rows_by_key(docs.select(row_key().alias("row"), "text"), candidates)
    with materialized(
        texts.select(*candidates.columns, content.alias("content")), "texts"
    ) as candidate_texts:
        canonical_mapping = _resolve_hash_collisions(candidate_texts)
    group_sizes = canonical_mapping.groupBy("keeper").agg(
        count("*").alias("group_size")
    )
    return digests.join(
        join_salted(canonical_mapping, group_sizes, "keeper", "row"), "row", "left"
    ).select(
        "row",
        coalesce("keeper", "row").alias("keeper"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "digest",
    )


def _resolve_hash_collisions(unresolved: DataFrame) -> DataFrame:
    """Map each row to its ``keeper``, the first row by rank with byte-identical content.

    Each row is compared with the first row that has the same hash. Mismatched rows go through
    another pass, so a single pass is enough unless there is a hash collision.
    """
    resolved_dfs = []
    while not resolved_dfs or not unresolved.isEmpty():
        first_row = min_by(struct("row", "content"), struct("rank", "row"))
        representatives = unresolved.groupBy("hash").agg(first_row.alias("first"))
        is_equal = col("content") == col("first.content")
        compared = materialize(
            join_salted(unresolved, representatives, "hash", "row").select(
                "hash",
                "row",
                "rank",
                when(is_equal, col("first.row")).alias("keeper"),
                when(~is_equal, col("content")).alias("content"),
            ),
            "compared",
        )
        resolved_dfs.append(
            compared.filter(col("keeper").isNotNull()).select("row", "keeper")
        )
        unresolved = compared.filter(col("keeper").isNull()).drop("keeper")
    return reduce(DataFrame.union, resolved_dfs)
