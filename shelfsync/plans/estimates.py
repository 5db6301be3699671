"""Approximate metrics from sketches and samples whose size does not grow with the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from shelfsync.functions.times import seconds_between
from shelfsync.operators.items import with_tenant
from shelfsync.operators.overlap import count_pairwise_overlap
from shelfsync.operators.skew import broadcast_if_few_rows, broadcast_if_small
from shelfsync.operators.titles import get_held_titles
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.paths import Location
from shelfsync.storage.scratch import materialize
from shelfsync.storage.tables import publish_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in an item's count is below 0.1% of the total row count.
MAX_TRACKED_ITEMS = 3_000


def approx_distinct_holdings(
    spark: SparkSession,
    source: Source,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: Location | None = None,
) -> DataFrame:
    """Store an HLL sketch per branch and estimate distinct titles by branch, tenant and overall."""
    branch_key = ["tenant_id", "branch_id"]
    sketches = (
        get_held_titles(open_catalog(spark, source), policy, branch_key)
        .groupBy(branch_key)
        .agg(
            F.sum("copy_count").alias("copy_count"),
            hll_sketch_agg("bib_id", REGISTER_BITS).alias("titles"),
        )
    )
    return combine_title_sketches(publish_table(sketches, output_dir, "title-sketches"))


def combine_title_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up stored branch sketches, counting a title held at several branches once."""
    level = (
        when(grouping("tenant_id") == 1, "all")
        .when(grouping("branch_id") == 1, "tenant")
        .otherwise("branch")
    )
    return (
        sketches.rollup("tenant_id", "branch_id")
        .agg(
            level.alias("group_level"),
            F.sum("copy_count").alias("copy_count"),
            hll_sketch_estimate(hll_union_agg("titles")).alias("approx_titles"),
        )
        .select("group_level", "tenant_id", "branch_id", "copy_count", "approx_titles")
    )


def approx_holdings_overlap(
    spark: SparkSession,
    source: Source,
    *,
    sample_size: int = 16_384,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate the Jaccard index of the title sets of every pair of branches.

    Each branch samples about ``sample_size`` titles, those with the lowest hashes. The larger
    branch of a pair has the lower hash threshold, so every shared title in its sample is also in
    the smaller branch's sample. The shared fraction of its sample therefore estimates the shared
    fraction of all its titles. Branches below the sample size are compared exactly.
    """
    titles = get_held_titles(open_catalog(spark, source), policy, ["branch_id"])
    titles = materialize(titles.select("branch_id", "bib_id"), "branch-titles")
    branch_sizes = titles.groupBy("branch_id").agg(count("*").alias("titles"))
    branch_sizes = materialize(branch_sizes, "branch-sizes")
    normalized_hash = xxhash64("bib_id") / 2.0**64 + 0.5
    is_sampled = normalized_hash * col("titles") <= sample_size
    samples = titles.join(broadcast_if_small(branch_sizes), "branch_id").filter(
        is_sampled
    )
    sample_overlap = count_pairwise_overlap(samples, thing="bib_id", holder="branch_id")

    titles_a = col("titles_a")
    titles_b = col("titles_b")
    larger_branch_sample_size = when(titles_a > titles_b, col("size_a")).otherwise(
        col("size_b")
    )
    scaled_overlap = (
        col("shared") * greatest(titles_a, titles_b) / larger_branch_sample_size
    )
    intersection = least(coalesce(scaled_overlap, lit(0.0)), titles_a, titles_b)
    return (
        _build_branch_pairs(branch_sizes)
        .join(sample_overlap, ["a", "b"], "left")
        .select(
            col("a").alias("branch_a"),
            col("b").alias("branch_b"),
            titles_a,
            titles_b,
            (intersection / (titles_a + titles_b - intersection)).alias(
                "approx_jaccard"
            ),
        )
    )


def _build_branch_pairs(branches: DataFrame) -> DataFrame:
    """Return all unordered branch pairs. The row count depends only on the number of branches."""
    left = branches.repartition(branches.sparkSession.sparkContext.defaultParallelism)
    right = broadcast_if_few_rows(branches.toDF("b", "titles_b"))
    return left.toDF("a", "titles_a").join(right, col("a") < col("b"))


def approx_load_delay_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate load delay percentiles, in seconds, by the tenant where status changes occurred."""
    catalog = open_catalog(spark, source)
    delay = seconds_between(col("changed_at"), col("loaded_at")).cast("double")
    events = (
        catalog["item_history"]
        .filter(col("changed_at").isNotNull())
        .select("history_id", "branch_id", delay.alias("delay"))
        .distinct()
    )
    quantiles = percentile_approx(
        "delay", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_tenant(events, catalog, "left")
        .groupBy("tenant_id")
        .agg(
            count("*").alias("event_count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("delays"),
        )
        .select("*", explode("delays").alias("pct", "delay_seconds"))
        .select("tenant_id", "pct", "event_count", "delay_seconds")
    )


def approx_busiest_items(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in each tenant's status history, typically catch-all item records.

    Returns every item with at least ``min_share`` of the tenant's rows, and none with less than
    half that share. Only one frequent-items sketch per tenant and task is shuffled.
    """
    catalog = open_catalog(spark, source)
    cutoff = 0.75 * min_share
    k = int(1 / cutoff) + 1
    top_items = expr(f"approx_top_k(item_id, {k}, {max(MAX_TRACKED_ITEMS, 20 * k)})")
    return (
        with_tenant(catalog["item_history"].filter(col("item_id").isNotNull()), catalog)
        .groupBy("tenant_id")
        .agg(count("*").alias("tenant_rows"), top_items.alias("busiest"))
        .select("*", inline("busiest").alias("item_id", "approx_rows"))
        .filter(col("approx_rows") >= cutoff * col("tenant_rows"))
        .select("tenant_id", "item_id", "tenant_rows", "approx_rows")
    )
