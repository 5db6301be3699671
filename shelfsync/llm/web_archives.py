"""Write WARC records to ZIP packages (WACZ) and read them back without extraction.

Reading takes two steps, connected by a DataFrame. ``read_index`` parses each package's ZIP or
ZIP64 central directory and its CDXJ indexes. ``read_records`` then fetches the byte ranges of the
given entries. Filtering the index therefore skips unneeded reads, and a single large package can
be read by many tasks in parallel.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)

from shelfsync.llm.rows import map_partition_rows, row_key
from shelfsync.llm.tasks import warc
from shelfsync.llm.text import or_empty
from shelfsync.operators.skew import join_salted
from shelfsync.session import get_shuffle_partitions
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder, materialized, write_new
from shelfsync.storage.tables import VersionStore

_PACKAGES_SCHEMA = "folder string, package string, records bigint, size bigint"
_ENTRIES_SCHEMA = (
    "folder string, package string, offset bigint, length bigint, "
    "url string, mime string, digest string"
)
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, captured_at string, "
    "refers_to string, payload binary"
)


def write_packages(
    pages: DataFrame,
    captured_at: datetime,
    output_dir: Location | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Write one WARC record per page to a new version of the output folder.

    Payloads are deduplicated across packages. Among pages with the same payload, the one with the
    smallest ``page_id`` is written as a response record. The rest become revisit records that
    reference it and store no payload.

    A null ``html`` becomes an empty payload, and long payloads are not truncated. A null or empty
    ``url`` becomes ``about:blank``; spaces and control characters in URLs are percent-encoded. A
    null ``page_id`` sorts last, and ties are broken by hash. Rows are deduplicated on all three
    columns. Other columns are ignored, and empty input produces no packages.

    Args:
        pages: Pages with ``page_id``, ``url`` and ``html``. The payload is ``html`` as UTF-8.
        captured_at: Capture timestamp for all records, in UTC.
        output_dir: Output location. Defaults to scratch space.
        min_revisit_bytes: Smaller payloads are always stored, since a revisit would save no space.
        package_bytes: Size at which a task rolls over to a new package. Bounds memory usage.

    Returns:
        One row per package, with ``folder`` (URI), ``package`` (name), ``records`` and ``size``.
    """
    spark = pages.sparkSession
    payload = or_empty("html").cast("binary")
    keyed_pages = pages.select(
        row_key("page_id", ("url", "html")).alias("row"),
        col("url").cast("string").alias("url"),
        payload.alias("payload"),
    )
    digests = keyed_pages.select("row", sha2("payload", 256).alias("digest")).distinct()
    with (
        materialized(digests, "digests") as stored_digests,
        VersionStore(
            resolve_output_folder(spark, output_dir, "web-archives")
        ).writing() as version,
    ):
        canonical_rows = stored_digests.groupBy("digest").agg(
            F.min("row").alias("first")
        )
        payload_size = octet_length("payload")
        is_revisit = (col("first") != col("row")) & (payload_size >= min_revisit_bytes)
        records = (
            keyed_pages.dropDuplicates(["row"])
            .join(join_salted(stored_digests, canonical_rows, "digest", "row"), "row")
            .sortWithinPartitions("row")
            .select(
                _record_id("row").alias("record_id"),
                when(is_revisit, _record_id("first")).alias("refers_to"),
                col("row.id").alias("page_id"),
                "url",
                "digest",
                payload_size.alias("size"),
                when(~is_revisit, col("payload")).alias("payload"),
            )
        )
        write_partition = partial(
            warc.write_packages, version.uri, captured_at, package_bytes
        )
        return write_new(
            map_partition_rows(records, write_partition, _PACKAGES_SCHEMA),
            version / "manifest",
        )


def find_packages(spark: SparkSession, folder: Location) -> DataFrame:
    """List the ``folder`` and ``package`` name of each .wacz or .zip file directly in a folder."""
    folder_path = SharedPath(spark, folder)
    files = spark.read.load(
        str(folder_path), "binaryFile", pathGlobFilter="*.{wacz,zip}"
    )
    file_name = substring_index("path", "/", -1)
    return files.select(
        lit(folder_path.uri).alias("folder"), file_name.alias("package")
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return each index entry's package, ``offset``, ``length``, ``url``, ``mime`` and ``digest``.

    Only ZIP directories and indexes are read. To prevent silent data loss, the job fails with the
    package name if a package is corrupt, has no index or contains deflate-compressed archives.
    """
    num_partitions = get_shuffle_partitions(packages.sparkSession)
    repartitioned = packages.select("folder", "package").repartition(
        num_partitions, "folder", "package"
    )
    return map_partition_rows(repartitioned, warc.read_indexes, _ENTRIES_SCHEMA)


def read_records(entries: DataFrame, span_bytes: int = 4 * 1024 * 1024) -> DataFrame:
    """Read the record for each index entry, coalescing adjacent entries into single range reads.

    Packages are partitioned across tasks in spans of ``span_bytes``. Missing headers are null.
    Revisit records have an empty payload; use ``resolve_revisits`` to look it up.

    Returns:
        ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``refers_to`` (the
        record ID that a revisit references) and ``payload`` (without HTTP headers).
    """
    span_index = floor(col("offset") / span_bytes)
    sorted_entries = (
        entries.select("folder", "package", "offset", "length")
        .repartition(
            get_shuffle_partitions(entries.sparkSession),
            "folder",
            "package",
            span_index,
        )
        .sortWithinPartitions("folder", "package", "offset")
    )
    return map_partition_rows(
        sorted_entries, warc.read_records, _RECORDS_SCHEMA
    ).withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "captured_at": col("captured_at").try_cast("timestamp_ntz"),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns from each record's original response.

    A non-revisit record is its own original. The struct is null for a revisit whose response is
    missing. ``records`` is scanned several times, so it should be materialized first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).withColumn("original", struct(*columns))
    originals = non_revisits.groupBy(col("record_id").alias("refers_to")).agg(
        F.min("original").alias("original")
    )
    revisits = join_salted(
        records.filter(is_revisit), originals, "refers_to", "record_id", "left"
    )
    return non_revisits.unionByName(revisits)


def _record_id(key_col: str) -> Column:
    """Build a name-based UUID from a row key, so revisits can derive response IDs without a lookup."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(
        md5(to_json(key_col)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
