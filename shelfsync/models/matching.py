"""Record linkage: suggest a matching numbered bib for each bib that cannot be synced.

Blocking avoids pairwise comparison. Each bib gets a set of progressively looser blocking keys, and
the strictest key that two bibs share determines their match *pattern*. Each pattern's precision is
estimated from the numbered bibs, called *donors*. All donors with the same key and pattern are
equally good candidates, so the smallest ID represents them regardless of how many there are.

A bib has about seven keys per title form (a hashed variant of its title). To reduce shuffle size,
rows are partitioned by form, and the keys are generated and compared within each partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    nullif,
    size,
    struct,
    substring_index,
    trim,
    upper,
    when,
    xxhash64,
)

from shelfsync.functions.descriptions import (
    MAIN_TITLE,
    NEAR_TITLE,
    WHOLE_TITLE,
    normalize_text,
    build_initials_key,
    build_name_key,
    build_title_hashes,
    extract_words,
)
from shelfsync.operators.numbers import get_identifying_numbers
from shelfsync.operators.skew import ALL_KEYS, hot_keys, join_with_hot_key_split
from shelfsync.session import estimate_task_count
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.scratch import materialize

UNKNOWN_YEAR = 9999

# Fields compared in addition to the title. A set of fields is encoded as a bitmask.
FIELD_BITS = {"name": 1, "material": 2, "initials": 4, "pub_year": 8}
# Maximum number of fields a key may ignore, by title similarity level. The author's full name does
# not count toward the limit: a key can always fall back to the initials, as a weaker pattern.
MAX_IGNORED_FIELDS = {WHOLE_TITLE: 0, MAIN_TITLE: 2, NEAR_TITLE: 1}

# ``conflicts`` is the bitmask of fields that differ, and ``unknowns`` of fields null in either bib.
# ``brevity`` ranges from 0 (three or more matching words) to 3. ``ambiguous`` is true when several
# donors match equally well. Lower is better for every column, and earlier columns take priority.
PATTERN_COLUMNS = ["conflicts", "likeness", "unknowns", "brevity", "ambiguous"]
PATTERN_FAMILY_COLUMNS = PATTERN_COLUMNS[:2]

# Prior strength: at this many examples, a pattern's precision and its family's weigh the same.
_PRIOR_EXAMPLES = 5


def missing_number_match(
    spark: SparkSession,
    source: Source,
    *,
    hold_out_every: int | None = 5,
    min_score: float = 0.4
) -> DataFrame:
    """Suggest a donor that is likely the same title, with a score, for each bib without a usable number.

    The score estimates the probability that the two bibs would share a number. For evaluation,
    numbered bibs whose ID is a multiple of ``hold_out_every`` are marked ``held_out`` and treated
    as unnumbered. Pass ``None`` or 0 to use all numbered bibs as donors.
    """
    catalog = open_catalog(spark, source)
    is_held_out = col("bib_id") % hold_out_every == 0 if hold_out_every else lit(False)
    numbers = get_identifying_numbers(catalog)
    holdout_flags = numbers.select("bib_id", is_held_out.alias("held_out")).distinct()
    bibs = (
        catalog["bibs"]
        .join(holdout_flags.withColumn("is_donor", ~col("held_out")), "bib_id", "left")
        .fillna(False, ["held_out", "is_donor"])
    )
    bibs = materialize(extract_bib_features(bibs), "described-bibs")
    matches = materialize(closest_donors(bibs), "closest-donors")
    pattern_scores = fit_pattern_scores(
        matches.filter("is_donor"), numbers.filter(~is_held_out)
    )
    suggestions = score_matches(matches.filter("not is_donor"), pattern_scores)
    return (
        bibs.filter("not is_donor")
        .join(suggestions.filter(col("score") >= min_score), "bib_id", "left")
        .select("bib_id", "held_out", "match_bib_id", "score")
    )


def extract_bib_features(bibs: DataFrame) -> DataFrame:
    """Replace the descriptive columns with normalized match fields and the title ``forms``, if any."""
    title_words = col("whole")
    words_before_subtitle = col("before_subtitle")
    main_title_words = when(
        size(words_before_subtitle) > 0, words_before_subtitle
    ).otherwise(title_words)
    return (
        bibs.withColumns(
            {name: normalize_text(col(name)) for name in ("title", "author")}
        )
        .withColumn("whole", extract_words(col("title")))
        .withColumn("before_subtitle", extract_words(substring_index("title", ":", 1)))
        .withColumns(
            {
                "forms": when(
                    size(title_words) > 0,
                    build_title_hashes(title_words, main_title_words),
                ),
                "material": nullif(upper(trim("material")), lit("")),
                "name": build_name_key(col("author")),
                "initials": build_initials_key(col("author")),
                "pub_year": nullif("pub_year", lit(UNKNOWN_YEAR)),
            }
        )
        .drop("title", "author", "whole", "before_subtitle")
    )


def closest_donors(bibs: DataFrame) -> DataFrame:
    """Return each bib's best donor as ``match_bib_id``, with its pattern. Excludes self-matches."""
    is_own_candidate = col("is_donor") & (col("gaps") == col("donor_gaps"))
    other_donor_count = col("donors") - is_own_candidate.cast("int")
    # An ignored field that is present in both bibs counts as a conflict. If the values are actually
    # equal, the bibs also share a stricter key, which takes precedence.
    missing_mask = col("gaps").bitwiseOR(col("donor_gaps"))
    match_columns = {
        "conflicts": col("ignored") - missing_mask,
        "unknowns": missing_mask,
        "brevity": 3 - least("words", lit(3)),
        "ambiguous": other_donor_count > 1,
        "match_bib_id": coalesce(nullif("lowest", "bib_id"), "highest"),
    }
    return (
        _build_keys_with_candidates(bibs)
        .filter(other_donor_count > 0)
        .withColumns(match_columns)
        .groupBy("bib_id", "is_donor")
        .agg(F.min(struct(*PATTERN_COLUMNS, "match_bib_id")).alias("best"))
        .select("bib_id", "is_donor", "best.*")
    )


def fit_pattern_scores(matches: DataFrame, numbers: DataFrame) -> DataFrame:
    """Estimate each pattern's ``score``: the fraction of its matches whose bibs share a number.

    Rare patterns are smoothed toward their family (patterns with the same conflicts and likeness).
    """
    true_positives = (
        matches.join(numbers, "bib_id")
        .join(
            numbers.toDF("match_bib_id", "number"),
            ["match_bib_id", "number"],
            "left_semi",
        )
        .select("bib_id", lit(True).alias("is_right"))
        .distinct()
    )
    family_window = Window.partitionBy(PATTERN_FAMILY_COLUMNS)
    family_score = (F.sum("right").over(family_window) + 1) / (
        F.sum("seen").over(family_window) + 2
    )
    score = (col("right") + _PRIOR_EXAMPLES * family_score) / (
        col("seen") + _PRIOR_EXAMPLES
    )
    return (
        matches.join(true_positives, "bib_id", "left")
        .groupBy(PATTERN_COLUMNS)
        .agg(F.count("*").alias("seen"), F.count("is_right").alias("right"))
        .select(
            *PATTERN_COLUMNS, score.alias("score"), family_score.alias("family_score")
        )
    )


def score_matches(matches: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``bib_id``, ``match_bib_id`` and the pattern score, falling back to the family score."""
    return (
        matches.join(
            scores.select(*PATTERN_FAMILY_COLUMNS, "family_score").distinct(),
            PATTERN_FAMILY_COLUMNS,
        )
        .join(scores.drop("family_score"), PATTERN_COLUMNS, "left")
        .select(
            "bib_id", "match_bib_id", coalesce("score", "family_score").alias("score")
        )
    )


def _build_keys_with_candidates(bibs: DataFrame) -> DataFrame:
    """Return one row per bib, blocking key and candidate group.

    A candidate group (``offer``) is the set of donors with that key and the same null fields
    (``gaps``).
    """
    field_hashes = [
        when(col(name).isNotNull(), xxhash64(name)).alias(name) for name in FIELD_BITS
    ]
    forms = bibs.select("bib_id", "is_donor", *field_hashes, inline("forms"))
    hot_forms = hot_keys(forms, "form")
    if not hot_forms:
        return _find_candidates_by_window(forms)
    if hot_forms == ALL_KEYS:
        return _find_candidates_by_join(forms)
    is_hot = col("form").isin(hot_forms)
    non_hot_candidates = _find_candidates_by_window(forms.filter(~is_hot))
    return non_hot_candidates.unionByName(
        _find_candidates_by_join(forms.filter(is_hot))
    )


def _find_candidates_by_window(forms: DataFrame) -> DataFrame:
    """Find candidates with a single shuffle, which suffices as every window partitions by form."""
    num_partitions = estimate_task_count(forms.sparkSession, forms.count())
    matchable_forms = _filter_groups_with_donor(
        forms.repartition(num_partitions, "form"), "form"
    )
    keyed_forms = _filter_groups_with_donor(
        _explode_blocking_keys(matchable_forms), "form", "key"
    )
    candidate_window = Window.partitionBy("form", "key", "gaps")
    donor_stats = [
        agg.over(candidate_window).alias(name)
        for name, agg in _donor_aggregations().items()
    ]
    candidate_groups = collect_set("offer").over(Window.partitionBy("form", "key"))
    return (
        keyed_forms.withColumn(
            "offer", struct(col("gaps").alias("donor_gaps"), *donor_stats)
        )
        .withColumn("offers", candidate_groups)
        .select(*keyed_forms.columns, inline("offers"))
    )


def _find_candidates_by_join(forms: DataFrame) -> DataFrame:
    """Find candidates by aggregation and join, for skewed forms with too many bibs for one task."""
    keyed_forms = _explode_blocking_keys(forms)
    donor_stats = [agg.alias(name) for name, agg in _donor_aggregations().items()]
    candidate_groups = (
        keyed_forms.filter("is_donor")
        .groupBy("key", col("gaps").alias("donor_gaps"))
        .agg(*donor_stats)
    )
    return join_with_hot_key_split(keyed_forms, candidate_groups, "key")


def _donor_aggregations() -> dict[str, Column]:
    donor_id = when(col("is_donor"), col("bib_id"))
    return {
        "lowest": F.min(donor_id),
        "highest": F.max(donor_id),
        "donors": F.count(donor_id),
    }


def _filter_groups_with_donor(df: DataFrame, *group_cols: str) -> DataFrame:
    """Keep the rows of groups that contain a donor and at least one other bib."""
    group_window = Window.partitionBy(*group_cols)
    can_match = (F.count("*").over(group_window) > 1) & bool_or("is_donor").over(
        group_window
    )
    return df.withColumn("can_match", can_match).filter("can_match").drop("can_match")


def _explode_blocking_keys(forms: DataFrame) -> DataFrame:
    """Generate a ``key`` per form and ``ignored`` bitmask that covers the null fields (``gaps``)."""
    ignored_mask = col("ignored")
    missing_mask = sum(
        col(name).isNull().cast("int") * bit for name, bit in FIELD_BITS.items()
    )
    key_fields = [
        when(ignored_mask.bitwiseAND(bit) == 0, col(name))
        for name, bit in FIELD_BITS.items()
    ]
    return (
        forms.withColumn("gaps", missing_mask)
        .withColumn("ignored", explode(_ignorable_field_sets(col("likeness"))))
        .filter(ignored_mask.bitwiseAND(col("gaps")) == col("gaps"))
        .withColumn("key", xxhash64("form", "ignored", *key_fields))
        .drop(*FIELD_BITS)
    )


def _ignorable_field_sets(similarity_level: Column) -> Column:
    name_bit = FIELD_BITS["name"]
    initials_bit = FIELD_BITS["initials"]
    ignored_counts = {
        mask: (mask & ~name_bit).bit_count()
        for mask in range(sum(FIELD_BITS.values()) + 1)
        if mask & name_bit or not mask & initials_bit
    }
    masks_by_level = (
        when(
            similarity_level == level,
            lit([mask for mask, count in ignored_counts.items() if count <= limit]),
        )
        for level, limit in MAX_IGNORED_FIELDS.items()
    )
    return coalesce(*masks_by_level)
