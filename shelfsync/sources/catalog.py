"""Storage-independent access to the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsync.functions.times import date_literal, start_of_day
from shelfsync.sources.parquet import get_stored_columns
from shelfsync.sources.schemas import SCHEMAS, check_types, require_columns
from shelfsync.storage.paths import Location

# Partition column of landing tables, and its value for accepted rows.
REJECT_REASON, ACCEPTED = "reject_reason", "none"


@runtime_checkable
class TableStore(Protocol):
    """Storage backend for the input tables."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the declared columns that exist in the table, plus any partition columns."""

    def promised(self, name: str) -> Sequence[str]:
        """Return the declared columns that the table is expected to have in this store."""


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet file or dataset per table, named ``<table>.parquet``.

    The history table may be partitioned by ``change_date`` or ``change_month`` (the first day of
    the month). For landing tables, ``read`` returns only the accepted rows.
    """

    location: Location

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        df = self.read_with_rejects(spark, name)
        is_landing_table = REJECT_REASON in df.columns
        return df.filter(col(REJECT_REASON) == ACCEPTED) if is_landing_table else df

    def read_with_rejects(self, spark: SparkSession, name: str) -> DataFrame:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{self.location}/{name}.parquet")
        stored_columns = get_stored_columns(name, df)
        return df if stored_columns == df.columns else df.selectExpr(stored_columns)

    def promised(self, name: str) -> Sequence[str]:
        return SCHEMAS[name].names


@dataclass(frozen=True)
class Catalog:
    """Provides the input tables by name, e.g. ``catalog["item_records"]``.

    Tables are opened lazily and reused, so every step of a job sees the same files. Requesting a
    column that is missing from the source raises ``SchemaError`` instead of returning nulls.
    """

    spark: SparkSession
    store: TableStore
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        return self.select(name, *SCHEMAS[name].names)

    def select(self, name: str, *columns: str) -> DataFrame:
        """Select the given columns without requiring the source to have the table's others."""
        require_columns(name, self._open(name).columns, columns)
        return self._open(name).selectExpr(*columns)

    def available(self, name: str) -> DataFrame:
        """Select all of a table's declared columns that exist in the source."""
        stored_columns = {column.lower() for column in self._open(name).columns}
        return self.select(
            name,
            *(column for column in SCHEMAS[name].names if column in stored_columns),
        )

    def history_since(self, start_date: date, *columns: str) -> DataFrame:
        """Return history rows on or after ``start_date``, using partition pruning where possible.

        Spark cannot skip Parquet row groups on TIMESTAMP_NTZ filters, so the nightly jobs rely on
        partition pruning to avoid scanning years of history. Selects all columns by default.
        """
        require_columns("item_history", self._open("item_history").columns, columns)
        history = self._open("item_history").filter(
            col("changed_at") >= start_of_day(start_date)
        )
        for partition_column, lower_bound in {
            "change_date": start_date,
            "change_month": start_date.replace(day=1),
        }.items():
            if partition_column in history.columns:
                history = history.filter(
                    col(partition_column) >= date_literal(lower_bound)
                )
        return history.selectExpr(*columns or SCHEMAS["item_history"].names)

    def with_tables(self, **tables: DataFrame) -> Catalog:
        """Return a copy of this catalog with the given tables overridden."""
        for name, df in tables.items():
            check_types(
                name, {column.name.lower(): column.dataType for column in df.schema}
            )
        return replace(self, overrides={**self.overrides, **tables})

    def for_tenant(self, tenant_id: int | None) -> Catalog:
        """Filter the catalog to one tenant's branches and items. No-op if ``tenant_id`` is None."""
        if tenant_id is None:
            return self
        branches = self.available("organizations").filter(
            col("parent_org_id") == tenant_id
        )
        return self.with_tables(organizations=branches).with_own_items()

    def for_tenants(self, tenants: DataFrame) -> Catalog:
        """Filter the catalog's branches to the tenants listed in the ``tenant_id`` column."""
        parent_orgs = tenants.select(col("tenant_id").alias("parent_org_id"))
        branches = self.available("organizations").join(
            parent_orgs, "parent_org_id", "left_semi"
        )
        return self.with_tables(organizations=branches)

    def with_own_items(self) -> Catalog:
        """Push the catalog's branch IDs down to the item scan. Assumes there are few branches."""
        branch_ids = [
            org_id for (org_id,) in self.select("organizations", "org_id").collect()
        ]
        branch_items = self.available("item_records").filter(
            col("branch_id").isin(branch_ids)
        )
        return self.with_tables(item_records=branch_items)

    def _open(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._opened:
            self._opened[name] = self.store.read(self.spark, name)
        return self._opened[name]


Source = Location | TableStore | Catalog


def open_catalog(spark: SparkSession, source: Source) -> Catalog:
    """Return a catalog backed by a Parquet folder or another table store, such as a database."""
    if isinstance(source, Catalog):
        return source
    return Catalog(
        spark, source if isinstance(source, TableStore) else ParquetFolder(source)
    )
