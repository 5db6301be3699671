"""Read the catalog from a relational database over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from shelfsync.sources.schemas import SCHEMAS, SchemaError, conform_to_schema


@dataclass(frozen=True)
class SourceTable:
    """A database table's name and the mapping from declared to source column names."""

    name: str
    columns: Mapping[str, str]


DEFAULT_LAYOUT = {
    name: SourceTable(name, {column: column for column in schema.names})
    for name, schema in SCHEMAS.items()
}

# Maps the tables and columns required by the feeds to their names in the circulation system.
CIRCULATION_LAYOUT = {
    "organizations": SourceTable(
        "Organizations",
        {"org_id": "OrganizationID", "parent_org_id": "ParentOrganizationID"},
    ),
    "item_statuses": SourceTable("ItemStatuses", {"item_status": "ItemStatusID"}),
    "record_statuses": SourceTable(
        "RecordStatuses",
        {"record_status": "RecordStatusID", "record_status_name": "RecordStatusName"},
    ),
    "bibs": SourceTable("BibliographicRecords", {"bib_id": "BibliographicRecordID"}),
    "control_numbers": SourceTable(
        "BibliographicTag035Index",
        {"bib_id": "BibliographicRecordID", "control_number": "SystemControlNumber"},
    ),
    "item_records": SourceTable(
        "CircItemRecords",
        {
            "item_id": "ItemRecordID",
            "bib_id": "AssociatedBibRecordID",
            "branch_id": "AssignedBranchID",
            "item_status": "ItemStatusID",
            "record_status": "RecordStatusID",
            "is_ill": "ILLFlag",
            "first_available_at": "FirstAvailableDate",
            "record_status_at": "RecordStatusDate",
        },
    ),
    "item_history": SourceTable(
        "ItemRecordHistory",
        {
            "item_id": "ItemRecordID",
            "old_item_status": "OldItemStatusID",
            "changed_at": "TransactionDate",
        },
    ),
}

# Tables that grow with the catalog. They are read in parallel, partitioned on their first column.
_LARGE_TABLES = (
    "bibs",
    "control_numbers",
    "item_records",
    "item_history",
    "item_changes",
)


@dataclass(frozen=True)
class Database:
    """A JDBC source for the input tables.

    Parallel reads do not share a transaction. If the catalog can change during a run, ingest it
    into landing tables first.

    Attributes:
        url: JDBC URL of the server and database.
        options: Additional JDBC options, such as ``user`` and ``password``.
        schema: Optional database schema used to qualify table names.
        layout: Table and column name mappings. Jobs that require an unmapped column fail.
        connections: Number of parallel reads per large table.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    layout: Mapping[str, SourceTable] = field(
        default_factory=lambda: DEFAULT_LAYOUT, repr=False
    )
    connections: int = 16

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        table = self._table(name)
        reader = self._reader(spark, self._qualified(table))
        actual_columns = {column.lower() for column in reader.load().columns}
        if missing := [
            column
            for column in table.columns.values()
            if column.lower() not in actual_columns
        ]:
            raise SchemaError(f"Table {table.name} lacks {', '.join(missing)}")
        if name in _LARGE_TABLES:
            reader = reader.options(**self._ranges(spark, table))
        renamed_columns = [
            col(source_column).alias(column)
            for column, source_column in table.columns.items()
        ]
        return conform_to_schema(name, reader.load().select(renamed_columns))

    def promised(self, name: str) -> Sequence[str]:
        return list(self._table(name).columns)

    def _table(self, name: str) -> SourceTable:
        if name not in self.layout:
            raise SchemaError(f"The database layout has no table for {name}")
        return self.layout[name]

    def _qualified(self, table: SourceTable) -> str:
        return f"{self.schema}.{table.name}" if self.schema else table.name

    def _reader(self, spark: SparkSession, relation: str) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(
                url=self.url,
                dbtable=relation,
                fetchsize=10_000,
                preferTimestampNTZ=True,
            )
            .options(**self.options)
        )

    def _ranges(self, spark: SparkSession, table: SourceTable) -> dict[str, str | int]:
        """Return the JDBC options for a partitioned read, querying the database for the bounds."""
        partition_column = next(iter(table.columns.values()))
        bounds_query = (
            f"(SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest"
            f" FROM {self._qualified(table)}) bounds"
        )
        lower_bound, upper_bound = self._reader(spark, bounds_query).load().first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": partition_column,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self.connections,
        }
