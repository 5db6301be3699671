"""Apply change data capture (CDC) inserts, updates and purges to items and derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shelfsync.operators.items import classify_items, get_tenant_items
from shelfsync.operators.skew import hide_partitioning
from shelfsync.operators.titles import TITLE_KEY, summarize_titles, get_title_states
from shelfsync.policy import Policy
from shelfsync.sources.catalog import Catalog
from shelfsync.sources.schemas import ITEM_ATTRIBUTES, SCHEMAS
from shelfsync.storage.paths import SharedPath
from shelfsync.storage.scratch import materialize
from shelfsync.storage.tables import KeyedTable

ITEM_COLUMNS = SCHEMAS["item_records"].names

_VERSION_COLUMNS = ["last_changed_at", "last_change_id"]
CHANGED_ITEM_SCHEMA = (
    "item_id bigint, bib_id bigint, branch_id bigint, item_status bigint, record_status bigint,"
    " is_ill boolean, first_available_at timestamp_ntz, record_status_at timestamp_ntz,"
    " last_changed_at timestamp_ntz, last_change_id bigint, is_purged boolean"
)
_TITLE_SCHEMA = "tenant_id bigint, bib_id bigint, acquired_at timestamp_ntz, dropped_at timestamp_ntz"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each item, regardless of arrival order.

    The result has the item columns plus ``last_changed_at``, ``last_change_id`` and ``is_purged``.
    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    change = struct(
        col("changed_at").alias("last_changed_at"),
        col("change_id").alias("last_change_id"),
        (col("change_type") == "purge").alias("is_purged"),
        *ITEM_ATTRIBUTES,
    )
    latest_per_item = changes.groupBy("item_id").agg(F.max(change).alias("latest"))
    return latest_per_item.select("item_id", "latest.*")


def apply_changes(items: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the latest changes into the items and remove purged items."""
    unchanged = items.join(latest, "item_id", "left_anti")
    return unchanged.select(ITEM_COLUMNS).union(
        latest.filter("not is_purged").select(ITEM_COLUMNS)
    )


class StoredItems:
    """A persisted item table that is updated incrementally from CDC events.

    Each row stores the version of its latest change, and purged items are kept as tombstones.
    Late-arriving older changes and replayed changes therefore have no effect.
    """

    def __init__(self, folder: SharedPath):
        self._table = KeyedTable(folder, CHANGED_ITEM_SCHEMA, ["item_id"])

    def seed(self, items: DataFrame) -> None:
        """Initialize the table from the given items, unless it already exists."""
        if not self._table.exists():
            defaults = {
                **dict.fromkeys(_VERSION_COLUMNS, lit(None)),
                "is_purged": lit(False),
            }
            self._table.replace(items.withColumns(defaults))

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return each item's latest change if it is newer than the stored version."""
        stored_versions = (
            self._table.read()
            .filter(col("last_change_id").isNotNull())
            .select("item_id", struct(*_VERSION_COLUMNS).alias("stored"))
        )
        is_newer = col("stored").isNull() | (struct(*_VERSION_COLUMNS) > col("stored"))
        joined = get_latest_changes(changes).join(stored_versions, "item_id", "left")
        return joined.filter(is_newer).drop("stored")

    def commit(self, pending: DataFrame) -> None:
        """Upsert the pending changes atomically."""
        self._table.upsert(pending)

    def read(self) -> DataFrame:
        """Return the non-purged items with their ``last_change_id``."""
        return (
            self._table.read()
            .filter("not is_purged")
            .select(*ITEM_COLUMNS, "last_change_id")
        )


class TitleStateStore:
    """Incrementally maintained title states per library, stored alongside their source items.

    The state is only valid for one policy and one branch-to-tenant mapping. If either changes,
    rebuild it in a new folder.
    """

    def __init__(self, folder: SharedPath, catalog: Catalog, policy: Policy):
        self._items = StoredItems(folder / "items")
        self._titles = KeyedTable(folder / "titles", _TITLE_SCHEMA, TITLE_KEY)
        self._source = catalog
        self._policy = policy

    def seed(self) -> None:
        """Initialize the item and title state tables from the catalog, unless they exist."""
        self._items.seed(self._source["item_records"])
        if not self._titles.exists():
            self._titles.replace(get_title_states(self.catalog(), self._policy))

    def apply(self, changes: DataFrame) -> None:
        """Apply the changes, recomputing only the old and new titles of the changed items.

        The items are committed last. If the job fails before that, the same changes are still
        pending on retry, and the same titles are recomputed.
        """
        pending = materialize(self._items.pending(changes), "pending-changes")
        stored_items = self._items.read()
        old_rows = stored_items.join(pending, "item_id", "left_semi")
        changed_items = old_rows.select(ITEM_COLUMNS).union(
            pending.select(ITEM_COLUMNS)
        )
        affected_titles = (
            get_tenant_items(self._source, changed_items).select(TITLE_KEY).distinct()
        )
        affected_titles = materialize(affected_titles, "touched-titles")
        updated = classify_items(
            self._source, self._policy, apply_changes(stored_items, pending)
        )
        items = hide_partitioning(
            updated.join(affected_titles, TITLE_KEY, "left_semi"), TITLE_KEY
        )
        states = summarize_titles(items, self._policy)
        self._titles.upsert(affected_titles.join(states, TITLE_KEY, "left"))
        self._items.commit(pending)

    def states(self) -> DataFrame:
        """Return the title states. A title with no items has null timestamps and is in no feed."""
        return self._titles.read()

    def catalog(self) -> Catalog:
        """Return the source catalog with ``item_records`` replaced by the stored items."""
        return self._source.with_tables(item_records=self._items.read())
