"""Normalize titles and authors into match keys that tolerate cataloguing variations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    array_union,
    arrow_udf,
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from shelfsync.tasks.unicode import decompose

WHOLE_TITLE, MAIN_TITLE, NEAR_TITLE = range(3)

# Sums are masked to 62 bits so that adding two of them never overflows.
_SUM_MASK = 2**62 - 1


def normalize_text(text: Column) -> Column:
    """Normalize case and Unicode form, and strip accents."""
    return regexp_replace(upper(arrow_udf(decompose, "string")(text)), r"\p{M}", "")


def extract_words(text: Column) -> Column:
    """Tokenize a text into sequences of letters and digits, in any script."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def build_name_key(name: Column) -> Column:
    """Build an order-independent key from a name's sorted words, or null if it has none."""
    return nullif(array_join(array_sort(extract_words(name)), " "), lit(""))


def build_initials_key(name: Column) -> Column:
    """Build a key from a name's sorted initials, or null if it has none.

    The key is the same for inverted and abbreviated forms of the name.
    """
    initials = array_sort(
        transform(extract_words(name), lambda word: word.substr(1, 1))
    )
    return nullif(array_join(initials, ""), lit(""))


def build_title_hashes(full_title_words: Column, main_title_words: Column) -> Column:
    """Build blocking keys for a tokenized title, so that its variants share at least one hash.

    Each key is a struct of the match type (``likeness``), the hash (``form``) and the number of
    whole words hashed (``words``). The full and main titles are hashed without spaces. Near-match
    hashes tolerate one substituted, deleted or inserted word, or one such character if the title
    is a single word.
    """

    def build_hash_struct(
        match_type: int, content: Column, word_count: Column
    ) -> Column:
        match_type_col = lit(match_type).alias("likeness")
        return struct(
            match_type_col,
            xxhash64(match_type_col, content).alias("form"),
            word_count.alias("words"),
        )

    tokens = when(
        size(main_title_words) == 1, split(get(main_title_words, 0), "")
    ).otherwise(main_title_words)
    exact_hashes = array(
        build_hash_struct(
            WHOLE_TITLE, array_join(full_title_words, ""), size(full_title_words)
        ),
        build_hash_struct(
            MAIN_TITLE, array_join(main_title_words, ""), size(main_title_words)
        ),
    )
    near_hashes = transform(
        _leave_one_out_hashes(tokens),
        lambda hash_sum: build_hash_struct(
            NEAR_TITLE, hash_sum, size(main_title_words) - 1
        ),
    )
    return concat(exact_hashes, near_hashes)


def _leave_one_out_hashes(tokens: Column) -> Column:
    """Compute the sum of all token hashes and each leave-one-out sum, in linear time."""

    def apply_mask(value: Column) -> Column:
        return value.bitwiseAND(_SUM_MASK)

    def subtract_each_hash(total: Column) -> Column:
        hashes_to_subtract = array_union(hashes, array(zero))
        return transform(
            hashes_to_subtract, lambda token_hash: apply_mask(total - token_hash)
        )

    hashes = transform(tokens, lambda token: apply_mask(xxhash64(token)))
    zero = lit(0).cast("bigint")
    return aggregate(
        hashes, zero, lambda acc, x: apply_mask(acc + x), subtract_each_hash
    )
