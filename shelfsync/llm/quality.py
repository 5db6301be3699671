"""Quality rules with a ledger: measure and judge each text once, then decide by bit masks.

The ledger has one row per document, with its measurements and one failure bit per rule. Policies
and ablations read only those bits, so trying another policy never touches the texts again.
Everything is made of built-in functions, and building the ledger needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    expr,
    flatten,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfsync.llm.text import WHITE_SPACE, or_empty, words
from shelfsync.storage.paths import Location
from shelfsync.storage.tables import publish_table

WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A condition on the measurements. Stored ledgers rely on a bit never changing its meaning."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


# The thresholds follow the heuristics of Rae et al. (2021), with more room for long words.
RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(4, "short_words", "word_chars < 3 * n_words"),
    QualityRule(5, "long_words", "word_chars > 12 * n_words"),
    QualityRule(6, "few_letters", "100 * n_letterless_words > 20 * n_words"),
    QualityRule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(8, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A numbered choice of the rules that reject a document."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - {rule.name for rule in RULES}:
            raise ValueError(f"Unknown rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(rule.mask for rule in RULES if rule.name in self.rules)

    def rejects(self) -> Column:
        return col("failures").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "many_symbols",
        "short_words",
        "long_words",
        "few_letters",
        "bullet_list",
        "cut_off_lines",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` and the counts that the rules look at.

    Words lie between ASCII white space. Lines end at a line feed and count if they have a word.
    ``n_dup_lines`` are equal to an earlier line, and ``n_repeat_words`` lie in a window of three
    words that occurs more than once.
    """
    has_word = f"[^{WHITE_SPACE}]"
    parts = docs.select(
        "doc_id",
        or_empty("text").alias("text"),
        words("text").alias("words"),
        F.filter(
            split(or_empty("text"), "\n"), lambda line: line.rlike(has_word)
        ).alias("lines"),
    )

    def matching(pieces: str, pattern: str) -> Column:
        return size(F.filter(pieces, lambda piece: piece.rlike(pattern)))

    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(col("words")),
        "n_letterless_words": size("words") - matching("words", r"\p{L}"),
        "n_lines": size("lines"),
        "n_bullet_lines": matching("lines", r"\A\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": matching("lines", r"(\.\.\.|…)\s*+\z"),
    }
    return parts.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def build_ledger(docs: DataFrame, ledger_dir: Location | None = None) -> DataFrame:
    """Store each row's measurements and the bits of its ``failures``, and return them.

    Every input row gives one ledger row, also if it is repeated or has no ``doc_id``. A null or
    empty text measures zero throughout and is too short. A long text is measured whole, in time
    n log n. A value exactly at a threshold passes. Other columns are ignored, and an empty table
    gives an empty ledger. ``shelfsync.storage.tables.read_table`` reads the folder again.
    """
    failures = sum(expr(rule.fails_if).cast("long") * rule.mask for rule in RULES)
    return publish_table(
        compute_quality_metrics(docs).withColumn("failures", failures),
        ledger_dir,
        "ledger",
    )


def apply_policy(ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add whether each document is ``kept``, the rules that reject it, and the policy's version."""
    names = [
        when(_fails_rule(rule), rule.name)
        for rule in RULES
        if rule.name in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": ~policy.rejects(),
            "rejected_by": concat_ws(",", *names),
            "policy_version": lit(policy.version),
        }
    )


def compute_rule_ablation(
    ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """What each rule contributes to a policy; no rows for an empty ledger.

    The ledger is first reduced to its distinct bit patterns, so the rules multiply only those.

    Returns:
        Per ``rule``: whether it is ``enforced``, the documents that fail it, and the documents and
        words for which it is decisive, because they fail no other enforced rule. These would come
        back if the rule were dropped, or go if it were added.
    """
    patterns = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(rule.name).alias("rule"), lit(rule.mask).alias("bit"))
            for rule in RULES
        )
    )
    bit, failures = col("bit"), col("failures")
    fails = failures.bitwiseAND(bit) != 0
    decides = failures.bitwiseAND(bit.bitwiseOR(policy.mask)) == bit

    def total(amount: str, condition: Column) -> Column:
        return F.sum(when(condition, col(amount)).otherwise(0))

    return (
        patterns.select("*", inline(rules))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            total("docs", fails).alias("failed_docs"),
            total("docs", decides).alias("decisive_docs"),
            total("words", decides).alias("decisive_words"),
        )
    )


def _fails_rule(rule: QualityRule) -> Column:
    return col("failures").bitwiseAND(rule.mask) != 0


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Sorting puts equal windows next to each other, so no window is compared with all others."""
    count = size(all_words) - (WINDOW_WORDS - 1)
    steps = range(WINDOW_WORDS)
    shifted = [
        F.slice(all_words, step + 1, count).alias(f"word{step}") for step in steps
    ]
    windows = sort_array(arrays_zip(*shifted, sequence(lit(1), count).alias("start")))

    def covered_words(ordered: Column) -> Column:
        def equals_previous(no: Column) -> Column:
            is_equal = lit(True)
            for step in reversed(steps):
                is_equal &= ordered[no][f"word{step}"] == ordered[no - 1][f"word{step}"]
            return is_equal

        def places(no: Column) -> Column:
            return array(
                *(ordered[at]["start"] + step for at in (no - 1, no) for step in steps)
            )

        repeats = F.filter(sequence(lit(1), count - 1), equals_previous)
        return size(array_distinct(flatten(transform(repeats, places))))

    # As a lambda's argument, the sorted array is computed once and not again for each element.
    return when(count > 1, transform(array(windows), covered_words)[0]).otherwise(0)
