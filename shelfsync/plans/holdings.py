"""Reports on current holdings, per tenant and across tenants.

A *held item* is a tenant's own copy of an existing bib, with a final record status and a
non-terminal item status.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    when,
)

from shelfsync.functions.control_numbers import has_prefix, is_blank, valid_number
from shelfsync.functions.times import month_start
from shelfsync.operators.items import classify_items
from shelfsync.operators.numbers import feed_number, get_valid_numbers
from shelfsync.operators.overlap import count_pairwise_overlap
from shelfsync.operators.sequences import OrderedSequences
from shelfsync.operators.set_cover import greedy_set_cover
from shelfsync.operators.titles import TITLE_KEY, count_held_copies, get_held_numbers
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.paths import Location
from shelfsync.storage.scratch import materialize
from shelfsync.storage.tables import publish_table, create_small_df


def current_holdings(
    spark: SparkSession,
    source: Source,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: Location | None = None,
) -> DataFrame:
    """Export all held control numbers, partitioned by tenant, for a full reload."""
    holdings = (
        get_held_numbers(open_catalog(spark, source), policy)
        .groupBy("tenant_id", "number")
        .agg(count("*").alias("bib_count"), F.sum("copy_count").alias("copy_count"))
        .select("tenant_id", feed_number(), "bib_count", "copy_count")
    )
    return publish_table(holdings, output_dir, "holdings", partition_by=["tenant_id"])


def unsyncable_titles(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank each tenant's held titles that lack a valid control number, for cataloguers to fix.

    The reason is ``bad_suffix`` if a control number has the expected prefix, ``other_numbers`` if
    the bib has any other non-blank control number, and ``no_number`` otherwise. Titles with the
    most items rank first.
    """
    catalog = open_catalog(spark, source)
    control_number = col("control_number")
    reason = (
        when(count(valid_number(control_number)) > 0, "syncable")
        .when(bool_or(has_prefix(control_number)), "bad_suffix")
        .when(bool_or(~is_blank(control_number)), "other_numbers")
    )
    bib_reasons = (
        catalog["control_numbers"].groupBy("bib_id").agg(reason.alias("reason"))
    )
    unsyncable = (
        catalog["bibs"]
        .join(bib_reasons, "bib_id", "left")
        .fillna({"reason": "no_number"})
        .filter(col("reason") != "syncable")
        .join(count_held_copies(catalog, policy), "bib_id")
        .select(*TITLE_KEY, "title", "reason", "copy_count")
    )
    worklist = materialize(unsyncable, "unsyncable").withColumn(
        "most_first", -col("copy_count")
    )
    ranked = OrderedSequences.of(worklist, "tenant_id", ["most_first", "bib_id"]).rows()
    return ranked.select(*unsyncable.columns, col("position").alias("priority"))


def number_coverage(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the share of held titles with a valid number, rolled up by tenant and material."""
    catalog = open_catalog(spark, source)
    numbered_bibs = (
        get_valid_numbers(catalog)
        .groupBy("bib_id")
        .agg((F.min("number") < F.max("number")).alias("has_several"))
    )
    min_tenant_id = F.min("tenant_id").over(Window.partitionBy("bib_id"))
    titles = (
        count_held_copies(catalog, policy)
        .join(catalog["bibs"].select("bib_id", "material"), "bib_id")
        .join(numbered_bibs, "bib_id", "left")
        .withColumn("is_first_holder", col("tenant_id") == min_tenant_id)
    )
    is_total = grouping("tenant_id") == 1
    is_subtotal = grouping("material") == 1

    def count_titles(condition: Column) -> Column:
        """Count matching titles, deduplicating across tenants in the grand total."""
        distinct_count = count_if(condition & col("is_first_holder"))
        return when(is_total, distinct_count).otherwise(count_if(condition))

    group_level = (
        when(is_total, "all").when(is_subtotal, "tenant").otherwise("material")
    )
    return (
        titles.rollup("tenant_id", "material")
        .agg(
            group_level.alias("group_level"),
            count_titles(lit(True)).alias("titles"),
            count_titles(col("has_several").isNotNull()).alias("numbered"),
            count_titles(col("has_several")).alias("multi_numbered"),
        )
        .select(
            "group_level",
            "tenant_id",
            "material",
            "titles",
            "numbered",
            "multi_numbered",
        )
        .withColumn("coverage", col("numbered") / col("titles"))
    )


def holdings_overlap(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the shared number count and Jaccard index for each pair of overlapping tenants."""
    held_numbers = get_held_numbers(open_catalog(spark, source), policy)
    union_size = col("size_a") + col("size_b") - col("shared")
    return count_pairwise_overlap(
        held_numbers, thing="number", holder="tenant_id"
    ).select(
        col("a").alias("tenant_a"),
        col("b").alias("tenant_b"),
        col("shared").alias("shared_numbers"),
        col("size_a").alias("numbers_a"),
        col("size_b").alias("numbers_b"),
        (col("shared") / union_size).alias("jaccard"),
    )


def branch_closure_impact(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count, per branch, the numbers that its tenant and the consortium would lose if it closed."""
    branch_key = ["branch_id", "tenant_id"]
    held_numbers = get_held_numbers(
        open_catalog(spark, source), policy, branch_key
    ).select(*branch_key, "number")
    # After deduplication, each window partition has at most one row per branch.
    tenant_branch_count = count("*").over(Window.partitionBy("number", "tenant_id"))
    consortium_branch_count = count("*").over(Window.partitionBy("number"))
    return (
        held_numbers.distinct()
        .withColumn("in_consortium", consortium_branch_count)
        .withColumn("in_tenant", tenant_branch_count)
        .groupBy(branch_key)
        .agg(
            count("*").alias("numbers_held"),
            count_if(col("in_tenant") == 1).alias("only_in_tenant"),
            count_if(col("in_consortium") == 1).alias("only_in_consortium"),
        )
    )


def monthly_holdings_change(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count titles gained and lost per tenant and month, with a running total of titles held.

    A title is gained when its first item becomes available and lost when its last item is deleted.
    """
    gained_at = F.min("first_available_at")
    all_deleted = bool_and(col("is_deleted") & col("record_status_at").isNotNull())
    lost_at = when(all_deleted, greatest(F.max("record_status_at"), gained_at))
    is_gain = col("event") == "gain"
    running_window = Window.partitionBy("tenant_id").orderBy("month_start")
    return (
        classify_items(open_catalog(spark, source), policy)
        .filter(col("first_available_at").isNotNull())
        .groupBy(TITLE_KEY)
        .agg(month_start(gained_at).alias("gain"), month_start(lost_at).alias("loss"))
        .unpivot("tenant_id", ["gain", "loss"], "event", "month_start")
        .filter(col("month_start").isNotNull())
        .groupBy("tenant_id", "month_start")
        .agg(count_if(is_gain).alias("gained"), count_if(~is_gain).alias("lost"))
        .withColumn(
            "titles_at_end", F.sum(col("gained") - col("lost")).over(running_window)
        )
    )


def rollout_order(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Order tenants for rollout by greedy set cover, so each step adds the most new numbers."""
    held_numbers = get_held_numbers(open_catalog(spark, source), policy)
    selections = greedy_set_cover(held_numbers, thing="number", holder="tenant_id")
    running_totals = accumulate(selection.gained for selection in selections)
    rows = [
        (step, *selection, next(running_totals))
        for step, selection in enumerate(selections, start=1)
    ]
    counts_schema = "own_numbers bigint, new_numbers bigint, covered_numbers bigint"
    return create_small_df(spark, rows, f"step int, tenant_id bigint, {counts_schema}")
