"""Detect the titles that each library has started or stopped holding since the nightly run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from shelfsync.functions.statuses import is_held
from shelfsync.operators.changes import CHANGED_ITEM_SCHEMA, get_latest_changes
from shelfsync.operators.items import get_tenant_items
from shelfsync.operators.titles import TITLE_KEY
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.receiver import ADD, DELETE
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.storage.partitions import BucketedTable
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder, materialized
from shelfsync.storage.tables import KeyedTable
from shelfsync.streaming.job import DEFAULT_BATCHES, StreamJob

_ITEM_KEY_COLUMNS = ["item_id", *TITLE_KEY]
_COPIES_SCHEMA = "item_id bigint, tenant_id bigint, bib_id bigint"
_TITLES_SCHEMA = "tenant_id bigint, bib_id bigint, copies_before bigint"


class HoldingFlips(StreamJob):
    """Compares copy counts in the nightly catalog snapshot with those after later item changes.

    Each changed item subtracts one copy from its title in the snapshot and adds one to its current
    title. On initialization, the job writes the snapshot data it needs to bucketed tables. Each
    micro-batch then reads only the buckets of its items and their titles, and upserts only their
    rows. The changes are relative to a single snapshot, so use a new folder for the next one.
    """

    table = "item_changes"

    def __init__(
        self, folder: SharedPath, catalog: Catalog, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(folder)
        self._catalog = catalog
        self._policy = policy
        self._copies = BucketedTable(
            folder / "nightly_copies", _COPIES_SCHEMA, ["item_id"], "item_id"
        )
        self._titles = BucketedTable(
            folder / "nightly_titles", _TITLES_SCHEMA, TITLE_KEY, "bib_id"
        )
        self._bibs = BucketedTable(
            folder / "bibs", "bib_id bigint", ["bib_id"], "bib_id"
        )
        self._changes = BucketedTable(
            folder / "changes",
            CHANGED_ITEM_SCHEMA,
            ["item_id", "last_change_id"],
            "item_id",
        )
        self._moves = BucketedTable(
            folder / "moves",
            f"{_COPIES_SCHEMA}, copies bigint",
            _ITEM_KEY_COLUMNS,
            "bib_id",
        )
        self._counts = KeyedTable(
            folder / "counts", f"{_TITLES_SCHEMA}, copies_after bigint", TITLE_KEY
        )

        self._copies.replace(self._held(catalog["item_records"]))
        nightly_counts_df = (
            self._copies.read()
            .groupBy(TITLE_KEY)
            .agg(count("*").alias("copies_before"))
        )
        self._titles.replace(nightly_counts_df)
        self._bibs.replace(catalog.select("bibs", "bib_id"))
        if self._changes.exists():
            self._moves.replace(
                self._moves_of(self._changes.read(), self._copies.read())
            )
            tables = (self._moves, self._titles, self._bibs)
            self._counts.replace(_count_copies(*(table.read() for table in tables)))

    def plan(self, events_df: DataFrame) -> DataFrame:
        return events_df.drop("loaded_at")

    def write(self, batch: DataFrame) -> None:
        self._changes.upsert(get_latest_changes(batch))
        item_ids_df = batch.select("item_id")
        deltas_df = self._moves_of(
            self._changes.matching(item_ids_df), self._copies.matching(item_ids_df)
        )
        with materialized(deltas_df, "moves") as stored_deltas_df:
            self._moves.upsert(stored_deltas_df)
            title_keys_df = stored_deltas_df.select(TITLE_KEY)
            bibs_df = self._bibs.matching(title_keys_df.select("bib_id"))
            self._counts.upsert(
                _count_copies(
                    self._moves.matching(title_keys_df),
                    self._titles.matching(title_keys_df),
                    bibs_df,
                )
            )

    def result(self) -> DataFrame:
        copies_before = col("copies_before")
        copies_after = col("copies_after")
        operation = when(copies_before == 0, ADD).otherwise(DELETE).alias("operation")
        flips_df = self._counts.read().filter(
            (copies_before == 0) != (copies_after == 0)
        )
        return flips_df.select(*TITLE_KEY, operation, copies_before, copies_after)

    def _held(self, items_df: DataFrame) -> DataFrame:
        return get_tenant_items(self._catalog, items_df).filter(is_held(self._policy))

    def _moves_of(
        self, changes_df: DataFrame, nightly_copies_df: DataFrame
    ) -> DataFrame:
        """Compute the ``copies`` delta (-1, 0 or 1) for each changed item and each title it has had.

        An intermediate title gets a delta of 0, which overwrites any delta stored for it earlier.
        At most one change per item is stored per micro-batch, so even hot keys have a small window.
        """
        version = struct("last_changed_at", "last_change_id")
        is_latest = version == F.max(version).over(Window.partitionBy("item_id"))
        flagged_df = changes_df.withColumn("copies", is_latest.cast("int"))
        added_df = self._held(flagged_df.filter("not is_purged")).select(
            *_ITEM_KEY_COLUMNS, "copies"
        )
        removed_df = nightly_copies_df.join(changes_df, "item_id", "left_semi").select(
            *_ITEM_KEY_COLUMNS, lit(-1)
        )
        return (
            added_df.union(removed_df)
            .groupBy(_ITEM_KEY_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
        )


def _count_copies(
    deltas_df: DataFrame, nightly_counts_df: DataFrame, bibs_df: DataFrame
) -> DataFrame:
    """Return nightly and current copy counts for the titles in ``deltas_df`` whose bib exists."""
    copies_before = zeroifnull("copies_before")
    return (
        deltas_df.groupBy(TITLE_KEY)
        .agg(F.sum("copies").alias("copies"))
        .join(nightly_counts_df, TITLE_KEY, "left")
        .join(bibs_df, "bib_id")
        .withColumns(
            {
                "copies_before": copies_before,
                "copies_after": copies_before + col("copies"),
            }
        )
    )


def stream_holding_flips(
    spark: SparkSession,
    source: Source,
    *,
    policy: Policy = DEFAULT_POLICY,
    batches: int = DEFAULT_BATCHES,
    state_dir: Location | None = None,
) -> DataFrame:
    """Stream the item changes and return the titles that each library started or stopped holding."""
    catalog = open_catalog(spark, source)
    job = HoldingFlips(
        resolve_output_folder(spark, state_dir, "holding-flips"), catalog, policy
    )
    return job.backfill(catalog, batches)
