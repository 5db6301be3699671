"""Pairwise overlap (co-occurrence counts) between the holdings of organizations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, when

from shelfsync.tasks.matrices import count_together


def collect_holder_sets(holdings: DataFrame, thing: str, holder: str) -> DataFrame:
    """Group by the ``thing`` column and collect distinct holders into a sorted ``members`` array.

    Holders are organizations, so the array size does not grow with the catalog.
    """
    members = sort_array(collect_set(holder))
    return holdings.groupBy(thing).agg(members.alias("members")).select("members")


def count_pairwise_overlap(holdings: DataFrame, thing: str, holder: str) -> DataFrame:
    """Return overlapping holder pairs ``a < b`` with counts ``shared``, ``size_a`` and ``size_b``.

    Each task multiplies its partition of the ``thing``-by-``holder`` incidence matrix with its
    transpose. A value shared by all holders therefore costs no more than any other, and the data
    is never exploded to one row per value and holder pair.
    """
    diagonal_count = F.max(when(col("a") == col("b"), col("shared")))
    return (
        collect_holder_sets(holdings, thing, holder)
        .mapInArrow(count_together, "a bigint, b bigint, shared bigint")
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .withColumns(
            {
                f"size_{side}": diagonal_count.over(Window.partitionBy(side))
                for side in "ab"
            }
        )
        .filter(col("a") < col("b"))
    )
