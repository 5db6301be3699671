"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that satisfy the token constraints, entropy balancing selects those that
minimize the per-token relative entropy to a prior. The rates have the form

    rate = min(max_repeats, prior * exp(source multiplier + feature multipliers . features))

and the multipliers minimize a convex dual whose gradient is the vector of constraint residuals.
Spark aggregates the gradient and Hessian for each Newton step. The source block of the Hessian is
diagonal, so source multipliers stay in a DataFrame regardless of cardinality, and the driver only
solves a system with one row per feature. Executors run only built-in Spark functions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    ifnull,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfsync.llm.rows import row_key, pack_distinct_rows
from shelfsync.llm.text import word_count
from shelfsync.operators.sequences import OrderedSequences
from shelfsync.operators.skew import MAX_BROADCAST_ROWS, join_salted
from shelfsync.session import get_shuffle_partitions
from shelfsync.storage.scratch import IterationCheckpoint, materialize

type Weights = Callable[[Column, Column], Column]

_CONTENT_COLUMNS = ("text", "source")
_RANGES_PER_PARTITION = 4
_COPIES_PER_CHUNK = 1_000
# Keeps the Newton system nonsingular when all of a source's rates are capped.
_RIDGE = 1e-12


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a weight function that looks up each source by name."""
    return lambda name, index: coalesce(
        *(when(name.eqNullSafe(key), float(weight)) for key, weight in weights.items()),
        lit(float(default)),
    )


def cyclic_weights(*weights: float) -> Weights:
    """Return a weight function that cycles over the sources in code point order, nulls last."""
    return lambda name, index: lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


@dataclass(frozen=True)
class MixConfig:
    """Target composition and solver settings for a data mix.

    Attributes:
        weights: Maps a source's name and its zero-based index among all names to its weight.
        volume: The size of the mix, as a multiple of the total input size.
        max_repeats: The maximum number of copies of a document. Any shortfall this causes in a
            source is redistributed among the others by weight.
        size: A document's token count. Defaults to its word count.
        prior: A document's relative sampling weight within its source, such as a quality score.
            Documents with a null or non-positive prior are never sampled. Defaults to uniform.
        means: Additional constraints, each a numeric or boolean feature and its token-weighted
            target mean. ``(col("lang") == "en", 0.5)`` requests 50% English. Nulls count as 0.
        seed: The random seed that determines which documents' rates are rounded up.
        tolerance: The maximum residual of a constraint, relative to its token count.
        max_iterations: The number of Newton steps after which the constraints are considered
            infeasible.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 4
    size: Column | None = None
    prior: Column | None = None
    means: Sequence[tuple[Column, float]] = ()
    seed: int = 0
    tolerance: float = 1e-7
    max_iterations: int = 50


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A source's sampled token count differs from its target by at most half the size of its largest
    document. Results are deterministic regardless of input partitioning.

    Every input row is counted and produces one output row, including duplicates and rows with a
    null ``doc_id``. Null is treated as a regular source. A null or empty text has size 0 and is not
    sampled. Other columns are ignored, and empty input returns no rows.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source``.
        config: The target mix.

    Returns:
        Per row: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, ``taken`` (the
        tokens sampled from the row), ``source``, ``rate`` and ``copies``.

    Raises:
        ValueError: If no sampling rates satisfy ``config.means``.
    """
    return _copies(docs, config).select(
        col("row.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        when(~col("source.is_null"), col("source.name")).alias("source"),
        "rate",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents with all their columns, replicated according to ``plan_mix``."""
    totals = _copies(docs, config).groupBy("row").agg(F.sum("copies").alias("copies"))
    copy_counts = materialize(totals.filter(totals.copies > 0), "copies")
    copies = col("copies")
    sampled = pack_distinct_rows(docs, row_key(content=_CONTENT_COLUMNS)).join(
        copy_counts, "row"
    )
    if not copy_counts.filter(copies > _COPIES_PER_CHUNK).isEmpty():
        # One row carries the copies of all its duplicates. Split them across tasks to avoid skew.
        chunk_offset = explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_CHUNK)))
        sampled = (
            sampled.withColumn("done", chunk_offset)
            .withColumn("copies", least(copies - col("done"), lit(_COPIES_PER_CHUNK)))
            .repartition(get_shuffle_partitions(docs.sparkSession), "row", "done")
        )
    return sampled.select("whole", explode(sequence(lit(1), copies))).select("whole.*")


def _copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    rows = materialize(_extract_features(docs, config), "sizes")
    strata = materialize(
        rows.groupBy("source", "prior", "features").agg(F.sum("size").alias("size")),
        "cells",
    )
    sources, feature_multipliers = _solve_multipliers(
        strata, _compute_source_targets(strata, config), config
    )
    # Round away floating-point noise from summation order so that rates are reproducible.
    rate = F.round(_sampling_rate(feature_multipliers, config), 9)
    with_rates = _join_sources(rows, sources, "row_no").withColumn("rate", rate)
    return _round_to_copies(
        with_rates.drop("prior", "features", "multiplier"), config.seed
    )


def _extract_features(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Project each row to the columns needed for sampling.

    Features are centered on their target means, so each must sum to zero over the mix's tokens.
    """
    size = word_count("text") if config.size is None else config.size.cast("long")
    prior = (
        lit(1.0)
        if config.prior is None
        else nanvl(config.prior.cast("double"), lit(0.0))
    )
    name = col("source").cast("string")
    features = [
        zeroifnull(feature.cast("double")) - mean for feature, mean in config.means
    ]
    return docs.select(
        row_key(content=_CONTENT_COLUMNS).alias("row"),
        monotonically_increasing_id().alias("row_no"),
        struct(
            name.isNull().alias("is_null"), ifnull(name, lit("")).alias("name")
        ).alias("source"),
        greatest(size, lit(0)).alias("size"),
        greatest(prior, lit(0.0)).alias("prior"),
        array(*features).cast("array<double>").alias("features"),
    )


def _compute_source_targets(strata: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``: its weight times a common level, capped at ``capacity``.

    Uses water-filling: the level rises until the unsaturated sources cover the shortfall of the
    saturated ones.
    """
    eligible_size = F.sum(when(col("prior") > 0, col("size")).otherwise(0))
    sizes = strata.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        (eligible_size * config.max_repeats).alias("capacity"),
        F.sum(col("size") * col("prior")).alias("prior_size"),
        lit(0).alias("all"),
    )
    ranked = OrderedSequences.of(sizes, "all", ["source"], ["source"]).rows()
    weight = greatest(
        config.weights(
            when(~col("source.is_null"), col("source.name")), ranked.position - 1
        ),
        lit(0.0),
    )
    sources = materialize(
        ranked.select(*sizes.columns, weight.alias("weight")), "sources"
    )

    level, num_saturated = 0.0, -1
    while True:
        is_saturated = col("weight") * level >= col("capacity")
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            count_if(is_saturated).alias("full"),
            F.sum(when(is_saturated, col("capacity")).otherwise(0)).alias("supplied"),
            F.sum(when(~is_saturated, col("weight"))).alias("open_weight"),
        ).first()
        if totals.full <= num_saturated or not totals.open_weight:
            return sources.withColumn(
                "target", least(col("weight") * level, "capacity")
            )
        level = (config.volume * totals.size - totals.supplied) / totals.open_weight
        num_saturated = totals.full


def _sampling_rate(feature_multipliers: np.ndarray, config: MixConfig) -> Column:
    """Return the exponentially tilted sampling rate.

    Targets of zero or full capacity are special-cased because they are limits of the tilting.
    """
    tilt = exp(col("multiplier") + _dot("features", feature_multipliers))
    max_rate = lit(float(config.max_repeats))
    return (
        when((col("target") == 0) | (col("prior") == 0) | (col("size") == 0), 0.0)
        .when(col("target") >= col("capacity"), max_rate)
        .otherwise(least(col("prior") * tilt, max_rate))
    )


def _solve_multipliers(
    strata: DataFrame, targets: DataFrame, config: MixConfig
) -> tuple[DataFrame, np.ndarray]:
    """Solve the dual; return the sources with their ``multiplier``, and the feature multipliers."""
    constant_columns = ["source", "source_size", "capacity", "target"]
    # The initial multiplier normalizes each source's priors to a mean of one.
    initial_multiplier = zeroifnull(log(try_divide("source_size", "prior_size")))
    sources = materialize(
        targets.select(*constant_columns, initial_multiplier.alias("multiplier")),
        "targets",
    )
    feature_multipliers = np.zeros(len(config.means))
    checkpoint = IterationCheckpoint("multipliers")
    for _ in range(config.max_iterations):
        derivatives = checkpoint.store(
            _compute_derivatives(strata, sources, feature_multipliers, config)
        )
        error, gradient, hessian = _build_reduced_system(
            derivatives, len(feature_multipliers)
        )
        if error <= config.tolerance:
            return (
                derivatives.select(*constant_columns, "multiplier"),
                feature_multipliers,
            )
        step = -np.linalg.lstsq(hessian, gradient, rcond=1e-9)[0]
        step /= max(1.0, np.abs(step).max(initial=0))
        feature_multipliers = feature_multipliers + step
        # Token counts are exponential in the multiplier, so log1p keeps the step from overshooting.
        source_step = log1p(greatest(-col("excess") / col("curvature"), lit(-0.9)))
        next_multiplier = (
            col("multiplier") + source_step - _dot("coupling", step) / col("curvature")
        )
        sources = derivatives.select(
            *constant_columns, next_multiplier.alias("multiplier")
        )
    raise ValueError(
        f"No rates meet the recipe; the best miss a constraint by {error:.2%}"
    )


def _compute_derivatives(
    strata: DataFrame,
    sources: DataFrame,
    feature_multipliers: np.ndarray,
    config: MixConfig,
) -> DataFrame:
    """Compute the dual's gradient and Hessian terms per source. Capped rates add no curvature."""
    rate = _sampling_rate(feature_multipliers, config)
    tokens = col("size") * rate
    uncapped_tokens = when(rate < config.max_repeats, tokens).otherwise(0.0)
    features = [col("features")[i] for i in range(len(feature_multipliers))]

    def sum_each(terms: list[Column]) -> Column:
        return array(*map(F.sum, terms)).cast("array<double>")

    with_salt_key = strata.withColumn("cell", xxhash64("prior", "features"))
    return (
        _join_sources(with_salt_key, sources, "cell")
        .groupBy(*sources.columns)
        .agg(
            (F.sum(tokens) - col("target")).alias("excess"),
            (F.sum(uncapped_tokens) + _RIDGE * (1 + col("target"))).alias("curvature"),
            sum_each([tokens * x for x in features]).alias("imbalance"),
            sum_each([uncapped_tokens * x for x in features]).alias("coupling"),
            sum_each(
                [uncapped_tokens * x * y for x, y in product(features, repeat=2)]
            ).alias("moments"),
        )
    )


def _build_reduced_system(
    derivatives: DataFrame, num_features: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the maximum relative residual and the Newton system with source rows eliminated."""
    indices = range(num_features)
    coupling = col("coupling")
    curvature = col("curvature")
    gradient = [
        col("imbalance")[i] - coupling[i] * col("excess") / curvature for i in indices
    ]
    hessian = [
        col("moments")[i * num_features + j] - coupling[i] * coupling[j] / curvature
        for i, j in product(indices, repeat=2)
    ]
    feature_residuals = [
        F.abs(F.sum(col("imbalance")[i])) / (F.sum("target") + 1) for i in indices
    ]
    max_source_residual = F.max(F.abs("excess") / (col("target") + 1))
    totals = derivatives.agg(
        greatest(lit(0.0), max_source_residual, *feature_residuals).alias("error"),
        array(*map(F.sum, gradient)).alias("gradient"),
        array(*map(F.sum, hessian)).alias("hessian"),
    ).first()
    return (
        totals.error,
        np.array(totals.gradient),
        np.reshape(totals.hessian, (num_features, num_features)),
    )


def _round_to_copies(with_rates: DataFrame, seed: int) -> DataFrame:
    """Round rates to integer ``copies``, using the cutoff closest to each source's token target.

    Documents are ranked by Pareto sampling (Rosén, 1997), which favors large fractional parts,
    and get an extra copy while the source's remaining deficit exceeds half their size. The running
    total is computed within ranges of the sort key, so no task processes an entire source.
    """
    fraction = col("rate") - floor("rate")
    uniform = (shiftrightunsigned(xxhash64("row", lit(seed)), 12) + 0.5) / 2.0**52
    sort_key = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + (1 - uniform) * fraction)
    )
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(with_rates.sparkSession)
    ranked = with_rates.withColumn(
        "place", when(fraction > 0, sort_key).otherwise(uniform)
    ).withColumns(
        {
            "range": floor(col("place") * num_ranges),
            "offered": when(fraction > 0, col("size")).otherwise(0),
            "certain": floor("rate") * col("size"),
        }
    )
    source_window = Window.partitionBy("source")
    preceding_tokens = F.sum("offered").over(source_window.orderBy("range")) - col(
        "offered"
    )
    range_offsets = (
        ranked.groupBy("source", "range")
        .agg(F.sum("offered").alias("offered"), F.sum("certain").alias("certain"))
        .select(
            "source",
            "range",
            (F.sum("certain").over(source_window) + preceding_tokens).alias("start"),
        )
    )
    range_window = Window.partitionBy("source", "range").orderBy(
        "place", "row", "row_no"
    )
    midpoint = col("start") + F.sum("offered").over(range_window) - col("offered") / 2
    should_round_up = (col("offered") > 0) & (midpoint < col("target"))
    copies = floor("rate") + should_round_up.cast("long")
    return ranked.join(range_offsets, ["source", "range"]).withColumn("copies", copies)


def _join_sources(rows: DataFrame, sources: DataFrame, salt_column: str) -> DataFrame:
    if sources.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(sources), "source")
    return join_salted(rows, sources, "source", salt_column)


def _dot(array_column: str, factors: np.ndarray) -> Column:
    return sum(
        (col(array_column)[i] * float(factor) for i, factor in enumerate(factors)),
        lit(0.0),
    )
