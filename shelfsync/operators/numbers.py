"""Extract the valid control numbers of each bib."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from shelfsync.functions.control_numbers import (
    format_canonical_number,
    has_prefix,
    is_well_formed,
    parse_number,
)
from shelfsync.operators.skew import broadcast_if_few_rows
from shelfsync.policy import Policy
from shelfsync.receiver import ADD, DELETE
from shelfsync.sources.catalog import Catalog
from shelfsync.storage.scratch import materialize


def feed_number() -> Column:
    """Format ``number`` as ``feed_number``. Jobs shuffle the integer rather than the string."""
    return format_canonical_number(col("number")).alias("feed_number")


def get_valid_numbers(catalog: Catalog, case_sensitive: bool = False) -> DataFrame:
    """Return ``bib_id`` and integer ``number`` for valid control numbers, including duplicates."""
    raw_number = col("control_number")
    return (
        catalog["control_numbers"]
        .filter(col("bib_id").isNotNull() & is_well_formed(raw_number, case_sensitive))
        .select("bib_id", parse_number(raw_number).alias("number"))
        .filter(col("number").isNotNull())
    )


def bib_numbers(catalog: Catalog) -> DataFrame:
    """Return each bib's distinct valid numbers. The delete feed includes all of them."""
    return get_valid_numbers(catalog).distinct()


def get_identifying_numbers(catalog: Catalog) -> DataFrame:
    """Return each bib's distinct positive numbers. Zero is a placeholder, not an identifier."""
    return bib_numbers(catalog).filter(col("number") > 0)


def get_min_numbers(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return each bib's numerically smallest valid number."""
    numbers = get_valid_numbers(catalog, policy.case_sensitive)
    return numbers.groupBy("bib_id").agg(F.min("number").alias("number"))


def filter_existing_bibs(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep the rows whose ``bib_id`` has not been purged from the catalog."""
    return df.join(catalog.select("bibs", "bib_id"), "bib_id", "left_semi")


def get_add_feed_numbers(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return the number sent in the add feed for each existing bib: its smallest valid number."""
    return filter_existing_bibs(get_min_numbers(catalog, policy), catalog)


def get_numbers_by_operation(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return each ``number`` to send per bib and ``operation``, using a single table scan.

    Adds are grouped by bib to select the minimum number. Deletes are also grouped by number, so
    every distinct number is kept. Does not check whether the bib still exists.
    """
    raw_number = col("control_number")
    is_delete = col("operation") == DELETE
    can_add = (
        has_prefix(raw_number, case_sensitive=True)
        if policy.case_sensitive
        else lit(True)
    )
    operations = when(can_add, lit([ADD, DELETE])).otherwise(lit([DELETE]))
    return (
        catalog["control_numbers"]
        .filter(col("bib_id").isNotNull() & is_well_formed(raw_number))
        .select(
            "bib_id",
            parse_number(raw_number).alias("number"),
            operations.alias("operations"),
        )
        .withColumn("operation", explode("operations"))
        .groupBy("bib_id", "operation", when(is_delete, col("number")))
        .agg(F.min("number").alias("number"))
        .filter(col("number").isNotNull())
        .select("bib_id", "operation", "number")
    )


def get_matching_bib_numbers(titles: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the ``bib_numbers`` rows of any bib that match a number of a small set of titles."""
    numbers = get_valid_numbers(catalog)
    title_numbers = (
        numbers.join(titles.select("bib_id").distinct(), "bib_id")
        .select("number")
        .distinct()
    )
    lookup = broadcast_if_few_rows(materialize(title_numbers, "numbers"))
    return numbers.join(lookup, "number", "left_semi").distinct()
