"""Helpers for processing narrow key tables and joining the results back to the full rows.

Operators work on a compact key column named ``row`` and shuffle text only when necessary.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsync.llm.tasks.blocks import RowFunction, apply_to_rows

# 2^26 bits in 64-bit words. Caps the broadcast filter's row count regardless of table size.
_BLOOM_FILTER_WORDS = 1 << 20


def row_key(id_column: str = "doc_id", content: tuple[str, ...] = ("text",)) -> Column:
    """Build a key that sorts rows by ``id``, nulls last, and breaks ties by content hash.

    Rows with the same id and the same 64-bit content hash are considered duplicate rows.
    """
    key = struct(col(id_column).isNull(), col(id_column), xxhash64(*content))
    # Match the key's type when read back from a table, where all fields are nullable. Otherwise,
    # joining the two would cast one side and trigger an extra shuffle.
    return key.cast("struct<lacks_id: boolean, id: bigint, content: bigint>")


def fetch_rows_by_key(wide_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join the columns of ``wide_df`` to a materialized table with one row per ``row`` key.

    A fixed-size Bloom filter drops non-matching wide rows at the scan. As the number of keys grows,
    more false positives reach the exact join, degrading to a full shuffle in the worst case.
    """
    key_hash = xxhash64("row")
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) != 0)
    candidates = wide_df.join(broadcast(bloom_filter), might_contain, "left_semi")
    return candidates.dropDuplicates(["row"]).join(keys_df, "row")


def pack_distinct_rows(df: DataFrame, key: Column) -> DataFrame:
    """Return one row per ``row`` key, with all input columns packed into a ``whole`` struct.

    Rows are deduplicated before the shuffle, keeping the one whose non-text columns sort first.
    """
    tiebreak_columns = [
        col(_quote_identifier(name)) for name in df.columns if name != "text"
    ]
    packed = df.select(
        key.alias("row"),
        struct("*").alias("whole"),
        struct(*tiebreak_columns).cast("string").alias("order"),
    )
    return packed.groupBy("row").agg(min_by("whole", "order").alias("whole"))


def select_canonical_documents(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each cluster's canonical document, whose ``row`` key equals the ``keeper`` column."""
    canonical_keys = clusters.where(col("row") == col("keeper"))
    return (
        pack_distinct_rows(docs, row_key())
        .join(canonical_keys, "row")
        .select("whole.*")
    )


def map_partition_rows(
    df: DataFrame, function: RowFunction, schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through a function, for file I/O or format conversion."""
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(
        partial(apply_to_rows, function, to_arrow_schema(schema)), schema
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
