"""Helpers for building small test catalogs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfsync.sources.schemas import SCHEMAS
from shelfsync.specs import build_spec_sql
from shelfsync.storage.scratch import SHARED_FOLDER_SETTING

# Timestamps before, exactly at and after the start of the default period.
OLD_TIMESTAMP = datetime(2024, 6, 1)
SINCE = datetime(2025, 3, 10)
RECENT_TIMESTAMP = datetime(2025, 3, 11)
ONE_MICROSECOND = timedelta(microseconds=1)

FINAL, PROVISIONAL, DELETED = 1, 2, 4

# Libraries 101 and 102, with one branch each.
DEFAULT_TABLES = {
    "organizations": [(1, None), (101, 1), (102, 1), (1000, 101), (1001, 102)],
    "record_statuses": [
        (FINAL, "Final"),
        (PROVISIONAL, "Provisional"),
        (DELETED, "Deleted"),
    ],
}
OTHER_LIBRARY = {"branch_id": 1001}

_id_counter = count(1_000_000)


def make_item(bib_id, **overrides) -> dict:
    """Build an item row, by default an on-shelf copy at library 101 that predates the period."""
    return {
        "item_id": next(_id_counter),
        "bib_id": bib_id,
        "branch_id": 1000,
        "item_status": 1,
        "record_status": FINAL,
        "is_ill": False,
        "first_available_at": OLD_TIMESTAMP,
        "record_status_at": OLD_TIMESTAMP,
    } | overrides


def event(item_id, old_status, new_status, timestamp, **overrides) -> dict:
    """Build an item history row, by default with no ingestion delay."""
    return {
        "history_id": next(_id_counter),
        "item_id": item_id,
        "branch_id": 1000,
        "old_item_status": old_status,
        "new_item_status": new_status,
        "changed_at": timestamp,
        "loaded_at": timestamp,
    } | overrides


def entry(entry_no, tenant_key, **overrides) -> dict:
    """Build a complete tenant settings entry with dummy credentials."""
    return {
        "entry_no": entry_no,
        "tenant_key": tenant_key,
        "tenant_name": f"Library {tenant_key}",
        "file_prefix": f"lib{tenant_key}",
        "sftp_username": "made-up-user",
        "sftp_password": "made-up-password",
        "remote_dir": f"/in/{tenant_key}",
        "add_collection_id": f"9{tenant_key}",
        "delete_collection_id": f"8{tenant_key}",
    } | overrides


def number(value: int) -> str:
    return f"(OCoLC){value}"


def sent(day: int, value: int, operation: str = "ADD", tenant_id: int = 101) -> tuple:
    return tenant_id, date(2025, 3, day), operation, "c", f",{number(value)}"


def deleted(deleted_at: datetime | None) -> dict:
    return {"record_status": DELETED, "record_status_at": deleted_at}


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the declared schema from dicts or tuples of the leading columns."""
    column_names = SCHEMAS[table_name].names
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(SCHEMAS[table_name]))


def write_catalog(folder: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Omitted tables get their default rows or are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = (DEFAULT_TABLES | tables).get(name, [])
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def query_duckdb(source: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `source` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or df.columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that column names, values and duplicate counts match, ignoring row order."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    actual_counts, expected_counts = (
        Counter(
            tuple((name, normalize(value)) for name, value in row.items())
            for row in rows
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_spec(df: DataFrame, spec_name: str, source: str) -> None:
    assert_same_rows(records(df), query_duckdb(source, build_spec_sql(spec_name)))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_shared_folder(spark, folder: Path | str):
    """Return a context manager that temporarily overrides the cluster's shared folder."""
    allow_core_conf_changes = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    return session_settings(
        spark, allow_core_conf_changes | {SHARED_FOLDER_SETTING: str(folder)}
    )
