"""Declared schemas of the input tables. Timestamps are wall-clock times without a time zone."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ITEM_ATTRIBUTES = {
    "bib_id": _ID,
    "branch_id": _ID,
    "item_status": _ID,
    "record_status": _ID,
    "is_ill": BooleanType(),
    "first_available_at": _TIME,
    "record_status_at": _TIME,
}

SCHEMAS = {
    "organizations": _table(org_id=_ID, parent_org_id=_ID, org_name=_TEXT),
    "item_statuses": _table(item_status=_ID, item_status_name=_TEXT),
    "record_statuses": _table(record_status=_ID, record_status_name=_TEXT),
    "bibs": _table(
        bib_id=_ID, title=_TEXT, author=_TEXT, pub_year=IntegerType(), material=_TEXT
    ),
    "control_numbers": _table(bib_id=_ID, control_number=_TEXT),
    "item_records": _table(item_id=_ID, **ITEM_ATTRIBUTES),
    "item_history": _table(
        history_id=_ID,
        item_id=_ID,
        branch_id=_ID,
        old_item_status=_ID,
        new_item_status=_ID,
        changed_at=_TIME,
        loaded_at=_TIME,
    ),
    "item_changes": _table(
        change_id=_ID,
        item_id=_ID,
        change_type=_TEXT,
        changed_at=_TIME,
        loaded_at=_TIME,
        **ITEM_ATTRIBUTES,
    ),
    "feed_archive": _table(
        tenant_id=_ID,
        run_date=DateType(),
        operation=_TEXT,
        collection_id=_TEXT,
        feed_line=_TEXT,
    ),
    "library_settings": _table(
        entry_no=_ID,
        tenant_key=_TEXT,
        tenant_name=_TEXT,
        file_prefix=_TEXT,
        sftp_username=_TEXT,
        sftp_password=_TEXT,
        remote_dir=_TEXT,
        add_collection_id=_TEXT,
        delete_collection_id=_TEXT,
    ),
    "settings_files": _table(file_path=_TEXT, json_text=_TEXT),
}

# Tables sourced from the circulation system.
CATALOG_TABLES = (
    "organizations",
    "item_statuses",
    "record_statuses",
    "bibs",
    "control_numbers",
    "item_records",
    "item_history",
)


class SchemaError(ValueError):
    """Raised when a source table does not match its declared schema."""


def check_types(table_name: str, actual_types: Mapping[str, DataType]) -> None:
    """Raise ``SchemaError`` on column type mismatches. All integer types count as compatible."""
    mismatches = []
    for field in SCHEMAS[table_name]:
        expected = field.dataType
        actual = actual_types.get(field.name, field.dataType)
        both_integers = isinstance(actual, IntegralType) and isinstance(
            expected, IntegralType
        )
        if actual != expected and not both_integers:
            mismatches.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if mismatches:
        raise SchemaError(f"Table {table_name}: {'; '.join(mismatches)}")


def require_columns(
    table_name: str, actual_columns: Iterable[str], required_columns: Iterable[str] = ()
) -> None:
    """Raise ``SchemaError`` if a required column is missing. Defaults to all declared columns."""
    present = {column.lower() for column in actual_columns}
    if missing := [
        column
        for column in required_columns or SCHEMAS[table_name].names
        if column not in present
    ]:
        raise SchemaError(
            f"Table {table_name}: {'; '.join(f'{column} is missing' for column in missing)}"
        )


def conform_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Cast each column to its declared type. ``df`` may have a subset of the declared columns."""
    return df.select(
        [
            col(column).cast(SCHEMAS[table_name][column].dataType)
            for column in df.columns
        ]
    )
