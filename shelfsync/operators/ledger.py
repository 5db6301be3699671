"""Track the last operation sent to the union catalog for each library and control number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from shelfsync.functions.control_numbers import is_feed_line, parse_feed_number
from shelfsync.receiver import ADD, DELETE, OPERATIONS
from shelfsync.storage.paths import SharedPath
from shelfsync.storage.tables import KeyedTable

SENT_FILE_KEY = ["tenant_id", "run_date", "operation", "collection_id"]
HOLDING_KEY = ["tenant_id", "number"]

_DATES = ["first_sent_on", "last_sent_on", "last_deleted_on"]
_LEDGER_SCHEMA = "tenant_id bigint, number bigint, first_sent_on date, last_sent_on date, last_deleted_on date"


def parse_archive_lines(archive: DataFrame) -> DataFrame:
    """Add the parsed ``number`` to archive rows, or null if the line or operation is malformed."""
    return archive.withColumn(
        "number", when(_is_well_formed(), parse_feed_number(col("feed_line")))
    )


def parse_valid_lines(archive: DataFrame) -> DataFrame:
    """Return the archive rows that the receiver could parse, with their ``number``."""
    parsed = archive.filter(_is_well_formed()).withColumn(
        "number", parse_feed_number(col("feed_line"))
    )
    return parsed.filter(col("number").isNotNull())


def build_ledger(archive: DataFrame) -> DataFrame:
    """Return the first and last sent dates and the ``last_operation`` for each holding."""
    return _with_last_operation(_aggregate_sent_dates(archive))


class StoredLedger:
    """A persisted ledger that is updated incrementally from batches of archive rows.

    Only minimum and maximum dates are stored, so merges are idempotent and order-independent,
    and a late-arriving file cannot override a newer one.
    """

    def __init__(self, folder: SharedPath):
        self._table = KeyedTable(folder, _LEDGER_SCHEMA, HOLDING_KEY)

    def merge(self, archive: DataFrame) -> None:
        """Upsert the holdings changed by the given archive rows."""
        stored = self._table.read().select(
            *HOLDING_KEY, struct(*_DATES).alias("stored")
        )
        merged = (
            _aggregate_sent_dates(archive)
            .join(stored, HOLDING_KEY, "left")
            .withColumns(
                {
                    "first_sent_on": least("first_sent_on", "stored.first_sent_on"),
                    "last_sent_on": greatest("last_sent_on", "stored.last_sent_on"),
                    "last_deleted_on": greatest(
                        "last_deleted_on", "stored.last_deleted_on"
                    ),
                }
            )
        )
        self._table.upsert(merged.filter(~struct(*_DATES).eqNullSafe(col("stored"))))

    def read(self) -> DataFrame:
        """Return the ledger with the same schema as ``build_ledger``."""
        return _with_last_operation(self._table.read())


def _is_well_formed() -> Column:
    return col("operation").isin(*OPERATIONS) & is_feed_line(col("feed_line"))


def _aggregate_sent_dates(archive: DataFrame) -> DataFrame:
    deleted_on = when(col("operation") == DELETE, col("run_date"))
    return (
        parse_valid_lines(archive)
        .groupBy(HOLDING_KEY)
        .agg(
            F.min("run_date").alias("first_sent_on"),
            F.max("run_date").alias("last_sent_on"),
            F.max(deleted_on).alias("last_deleted_on"),
        )
    )


def _with_last_operation(dates: DataFrame) -> DataFrame:
    """Derive ``last_operation``. A run sends deletes after adds, so deletes win same-day ties."""
    last_op = when(col("last_deleted_on") == col("last_sent_on"), DELETE).otherwise(ADD)
    return dates.select(
        *HOLDING_KEY, last_op.alias("last_operation"), "first_sent_on", "last_sent_on"
    )
