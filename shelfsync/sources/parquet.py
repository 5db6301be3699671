"""Detect which declared columns are present in a Parquet table."""

from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from shelfsync.sources.schemas import SCHEMAS, check_types
from shelfsync.storage.paths import SharedPath

# A Parquet file ends with a 4-byte footer length followed by a 4-byte magic number.
_TRAILER_BYTES = 8


def get_stored_columns(table_name: str, df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that exist in storage, rather than being null-filled by Spark.

    ``df`` must be read with the declared schema. Like Spark's schema inference, this relies on a
    single file's footer, but it does not trigger a job. It uses the last file by path, which is
    the newest in a time-partitioned table. A type mismatch raises ``SchemaError``.
    """
    spark = df.sparkSession
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of one per file.
    input_paths = spark._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).mkString("\n")
    if not input_paths:
        return df.columns
    last_file = SharedPath(spark, unquote(max(input_paths.split("\n"))))
    footer_length = int.from_bytes(last_file.read_end(_TRAILER_BYTES)[:4], "little")
    footer = pq.read_metadata(
        pa.BufferReader(last_file.read_end(footer_length + _TRAILER_BYTES))
    )
    stored_types = {
        field.name.lower(): from_arrow_type(field.type, prefer_timestamp_ntz=True)
        for field in footer.schema.to_arrow_schema()
        if field.name.lower() in SCHEMAS[table_name].names
    }
    check_types(table_name, stored_types)
    return [
        column
        for column in df.columns
        if column in stored_types or f"/{column}=" in str(last_file)
    ]
