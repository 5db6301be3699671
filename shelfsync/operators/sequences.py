"""Skew-tolerant row numbering and lag/lead within each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from shelfsync.operators.skew import ALL_KEYS, broadcast_if_few_rows, hot_keys
from shelfsync.session import get_shuffle_partitions
from shelfsync.storage.scratch import materialize

_SEQUENCE_COLUMNS = ["position", "previous", "following"]


@dataclass(frozen=True)
class OrderedSequences:
    """Rows ordered within each key, with three added window columns.

    ``position`` is the 1-based row number. ``previous`` and ``following`` are the lag and lead rows
    as structs, null at the start and end of a sequence.

    Non-skewed keys use a regular window, which sends all rows of a key to one task. Hot keys are
    range-partitioned and windowed per range. Only each range's row count and first and last rows
    are then combined to correct the values across range boundaries.
    """

    key: str
    order: Sequence[str]
    carried: Sequence[str]
    has_copies: bool
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        carried: Sequence[str] = (),
        has_copies: bool = False,
    ) -> OrderedSequences:
        """Build one sequence per key, in ascending order.

        Args:
            df: Input rows. The key and order columns must be non-null, and only exact duplicates
                may tie on all of them.
            key: The column to partition by.
            order: The columns to sort by within each key.
            carried: The columns to include in the lag and lead structs. Defaults to the key.
            has_copies: Whether the input may contain duplicate rows. If so, they are deduplicated.
        """
        hot_values = hot_keys(df, key)
        carried = carried or [key]
        if not hot_values:
            return cls(key, order, carried, has_copies, df, None)
        is_hot = lit(True) if hot_values == ALL_KEYS else col(key).isin(hot_values)
        # Range partitioning cannot split identical rows, so deduplicate first.
        hot_df = df.filter(is_hot).distinct() if has_copies else df.filter(is_hot)
        ranged_df = hot_df.repartitionByRange(key, *order).withColumn(
            "range", spark_partition_id()
        )
        return cls(key, order, carried, has_copies, df.filter(~is_hot), ranged_df)

    def keep(self, condition: Column, **extra_columns: Column) -> OrderedSequences:
        """Filter the sequences to the rows that match a condition.

        The condition and any extra columns to add may reference the three window columns.
        """
        ordinary_df, hot_df = (
            (
                None
                if df is None
                else df.filter(condition)
                .withColumns(extra_columns)
                .drop(*_SEQUENCE_COLUMNS)
            )
            for df in self._annotated()
        )
        return replace(self, has_copies=False, ordinary=ordinary_df, hot=hot_df)

    def rows(self) -> DataFrame:
        """Return all rows with their ``position``, ``previous`` and ``following`` columns."""
        ordinary_df, hot_df = self._annotated()
        return (
            ordinary_df
            if hot_df is None
            else ordinary_df.unionByName(hot_df.drop("range"))
        )

    def _annotated(self) -> tuple[DataFrame, DataFrame | None]:
        hot_df = None if self.hot is None else self._across_ranges(self.hot)
        return self._within(self.ordinary, self.key), hot_df

    def _within(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*self.order)
        payload = struct(*self.carried)
        position = dense_rank().over(window).cast("bigint")
        df = df.withColumns(
            {"position": position, "previous": lag(payload).over(window)}
        )
        if self.has_copies:
            is_first = row_number().over(window) == rank().over(window)
            df = df.withColumn("is_first", is_first).filter("is_first").drop("is_first")
        return df.withColumn("following", lead(payload).over(window))

    def _across_ranges(self, ranged_df: DataFrame) -> DataFrame:
        # Range bounds are sampled, so materialize to ensure that both consumers see the same ranges.
        ranged_df = materialize(ranged_df, "hot-keys")
        partitioned_df = ranged_df.repartitionById(
            get_shuffle_partitions(ranged_df.sparkSession), "range"
        )
        # There is at most one boundary row per shuffle partition, plus one per hot key.
        boundaries = broadcast_if_few_rows(materialize(self._seams(ranged_df), "seams"))
        return (
            self._within(partitioned_df, self.key, "range")
            .join(boundaries, [self.key, "range"])
            .select(
                *ranged_df.columns,
                (col("position") + col("rows_before")).alias("position"),
                coalesce("previous", "row_before").alias("previous"),
                coalesce("following", "row_after").alias("following"),
            )
        )

    def _seams(self, ranged_df: DataFrame) -> DataFrame:
        """Return the row offset and the adjacent rows on either side for each range of a key."""
        payload = struct(*self.carried)
        sort_key = struct(*self.order)
        range_stats = ranged_df.groupBy(self.key, "range").agg(
            count("*").alias("size"),
            min_by(payload, sort_key).alias("first"),
            max_by(payload, sort_key).alias("last"),
        )
        window = Window.partitionBy(self.key).orderBy("range")
        return range_stats.select(
            self.key,
            "range",
            (F.sum("size").over(window) - col("size")).alias("rows_before"),
            lag("last").over(window).alias("row_before"),
            lead("first").over(window).alias("row_after"),
        )
