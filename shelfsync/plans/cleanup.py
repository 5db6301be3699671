"""Write a copy of the catalog with deduplicated bibs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from shelfsync.concurrency import run_concurrently
from shelfsync.operators.numbers import get_add_feed_numbers, bib_numbers
from shelfsync.operators.skew import join_with_hot_key_split
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.storage.paths import Location
from shelfsync.storage.scratch import resolve_output_folder, materialize, write_new
from shelfsync.storage.tables import VersionStore


def duplicate_bib_merge(
    spark: SparkSession,
    source: Source,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: Location | None = None,
) -> DataFrame:
    """Deduplicate bibs by add feed number and return each bib's survivor with post-merge counts.

    The lowest ``bib_id`` in each group survives and inherits the others' items and control numbers.
    The placeholder 0 and negative numbers are never matched. The source is not modified: ``bibs``,
    ``control_numbers``, ``item_records`` and the ``merged_bibs`` mapping are written as a new
    version in the output folder, which ``plans.landing.latest_snapshot`` can locate.
    """
    catalog = open_catalog(spark, source)
    bibs, numbers, items = (
        catalog[name] for name in ("bibs", "control_numbers", "item_records")
    )
    with VersionStore(
        resolve_output_folder(spark, output_dir, "merged-catalog")
    ).writing() as version:
        mapping = write_new(
            _build_survivor_mapping(catalog, policy), version / "merged_bibs.parquet"
        )
        tables = {
            "bibs": bibs.join(mapping, "bib_id", "left_anti"),
            "control_numbers": _remap_bib_ids(numbers, mapping),
            "item_records": _remap_bib_ids(items, mapping),
        }
        paths = {name: version / f"{name}.parquet" for name in tables}
        run_concurrently(
            spark, [partial(write_new, tables[name], paths[name]) for name in tables]
        )
    survivors = _remap_bib_ids(
        bibs.select("bib_id", col("bib_id").alias("original")), mapping
    )
    counts = _counts(open_catalog(spark, version))
    return join_with_hot_key_split(
        materialize(survivors, "survivors"), counts, "bib_id", "left"
    ).select(
        col("original").alias("bib_id"),
        col("bib_id").alias("survivor_bib_id"),
        *(
            zeroifnull(column).alias(column)
            for column in ("item_count", "number_count")
        ),
    )


def _build_survivor_mapping(catalog: Catalog, policy: Policy) -> DataFrame:
    """Map each duplicate ``bib_id`` to the ``survivor_bib_id`` that replaces it."""
    add_numbers = materialize(
        get_add_feed_numbers(catalog, policy).filter(col("number") > 0), "senders"
    )
    groups = add_numbers.groupBy("number").agg(
        F.min("bib_id").alias("survivor_bib_id"), count("*").alias("bibs")
    )
    return (
        join_with_hot_key_split(add_numbers, groups.filter(col("bibs") > 1), "number")
        .filter(col("bib_id") != col("survivor_bib_id"))
        .select("bib_id", "survivor_bib_id")
    )


def _remap_bib_ids(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each merged ``bib_id`` with its ``survivor_bib_id``."""
    joined = join_with_hot_key_split(df, mapping, "bib_id", "left")
    return joined.withColumn("bib_id", coalesce("survivor_bib_id", "bib_id")).select(
        df.columns
    )


def _counts(catalog: Catalog) -> DataFrame:
    item_counts = (
        catalog["item_records"].groupBy("bib_id").agg(count("*").alias("item_count"))
    )
    number_counts = (
        bib_numbers(catalog).groupBy("bib_id").agg(count("*").alias("number_count"))
    )
    return item_counts.join(number_counts, "bib_id", "full")
