"""Run a user-supplied SQL file for multiple libraries.

The file contains one Spark SQL query over the catalog tables. It may use the ``:since`` parameter
and return any columns. Its sort order, if any, is preserved in the output. Two forms are supported:

- *Multi-tenant*: the query returns a ``tenant_id`` column, which routes each row to a library's
  file and is not exported. This form always runs once.
- *Single-tenant*: the query uses the ``:tenant_id`` parameter. It runs once if Spark can decorrelate
  it into joins. If not, or if it specifies a sort order, it runs once per library.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark import errors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelfsync.functions.text import to_delimited_line
from shelfsync.operators.skew import broadcast_if_small
from shelfsync.sources.catalog import Catalog
from shelfsync.sources.schemas import CATALOG_TABLES
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import materialize
from shelfsync.storage.tables import create_small_df

logger = logging.getLogger(__name__)

# Also match quoted text and comments, so that parameters and semicolons inside them are not replaced.
_SQL_TOKEN_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?<![\w:]):\w+|;""",
    re.DOTALL,
)
# Exceptions caused by invalid data, as opposed to cluster failures.
_DATA_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
)


class UserQuery:
    """A SQL query loaded from a file and validated against the catalog.

    A missing file raises ``FileNotFoundError`` and an invalid query raises ``AnalysisException``.
    Results contain ``tenant_id`` followed by the exported columns. These are aliased to ``value_0``,
    ``value_1`` and so on, because their original ``names`` may contain duplicates.
    """

    def __init__(self, catalog: Catalog, path: Location, since: date):
        self._spark = catalog.spark
        self._text = SharedPath(catalog.spark, path).read_bytes().decode("utf-8-sig")
        self._since = since
        tokens = set(re.findall(r"\w+", self._text.lower()))
        self._tables = {
            name: catalog.available(name) for name in CATALOG_TABLES if name in tokens
        }
        self._trial = self._run(self._bound_to("0L"))
        self._is_ordered = any(_find_plan_nodes(self._trial, "Sort"))

        self.names = list(self._trial.columns)
        lower_names = [name.lower() for name in self.names]
        is_multi_tenant = (
            "tenant_id" in lower_names
            and ":tenant_id" not in _SQL_TOKEN_PATTERN.findall(self._text)
        )
        self._tenant_column = (
            lower_names.index("tenant_id") if is_multi_tenant else None
        )
        if is_multi_tenant:
            del self.names[self._tenant_column]
        self._values = [f"value_{index}" for index in range(len(self.names))]

    @property
    def header(self) -> str:
        return ",".join(self.names)

    def for_tenants(self, tenants: DataFrame) -> DataFrame:
        """Return the query results for every ``tenant_id`` in ``tenants``."""
        return self._results(_collect_tenant_ids(tenants)).drop("position")

    def export(self, tenants: DataFrame) -> tuple[DataFrame, dict[int, str]]:
        """Materialize ``tenant_id``, ``position`` and ``line``, and return them with errors by tenant.

        On a data error, the tenant list is bisected to isolate the failing tenants, so that a bad
        row only fails its own library's file.
        """
        return self._export(_collect_tenant_ids(tenants))

    def _export(self, tenant_ids: Sequence[int]) -> tuple[DataFrame, dict[int, str]]:
        line = to_delimited_line(map(col, self._values)).alias("line")
        lines = self._results(tenant_ids).select("tenant_id", "position", line)
        try:
            return materialize(lines, "query-lines"), {}
        except _DATA_ERRORS as error:
            if len(tenant_ids) <= 1:
                message = f"The query failed with {error.getCondition()}"
                return empty_export(self._spark), dict.fromkeys(tenant_ids, message)
        midpoint = len(tenant_ids) // 2
        (left_df, left_failures), (right_df, right_failures) = map(
            self._export, (tenant_ids[:midpoint], tenant_ids[midpoint:])
        )
        return left_df.union(right_df), left_failures | right_failures

    def _results(self, tenant_ids: Sequence[int]) -> DataFrame:
        """Return the given tenants' rows, with a ``position`` that follows the query's sort order."""
        if self._tenant_column is not None:
            tenant_index = self._tenant_column
            df = self._trial.toDF(
                *self._values[:tenant_index], "tenant_id", *self._values[tenant_index:]
            )
            df = df.withColumn("tenant_id", col("tenant_id").cast("bigint"))
            return self._numbered(df.filter(col("tenant_id").isin(tenant_ids)))
        if len(tenant_ids) > 1:
            if (
                not self._is_ordered
                and (df := self._joined_laterally(tenant_ids)) is not None
            ):
                return self._numbered(df)
            logger.warning(
                "The query runs once for each of %d libraries. To run it once for all,"
                " return a tenant_id column instead of using :tenant_id",
                len(tenant_ids),
            )
        tenant_dfs = [self._for_one(tenant_id) for tenant_id in tenant_ids]
        return reduce(DataFrame.union, tenant_dfs or [self._for_one(0).limit(0)])

    def _for_one(self, tenant_id: int) -> DataFrame:
        df = self._run(self._bound_to(f"({tenant_id:d}L)"))
        tenant_df = df.select(lit(tenant_id).cast("bigint"), "*")
        return self._numbered(tenant_df.toDF("tenant_id", *self._values))

    def _joined_laterally(self, tenant_ids: Sequence[int]) -> DataFrame | None:
        """Return all results from one lateral join, or None if Spark cannot safely decorrelate it."""
        tenants = create_small_df(
            self._spark, [(tid,) for tid in tenant_ids], "run_tenant_id bigint"
        )
        lateral_query = (
            f"SELECT * FROM run_tenants, LATERAL {self._bound_to('run_tenant_id')}"
        )
        try:
            df = self._run(lateral_query, run_tenants=broadcast_if_small(tenants))
        except errors.AnalysisException:
            return None
        # Spark accepts a correlated tenant ID in an outer join condition, but drops unmatched rows.
        for join in _find_plan_nodes(df, "Join"):
            is_inner = join["joinType"]["object"].endswith(".Inner$")
            if not is_inner and any(
                _find_nodes(join.get("condition"), "OuterReference")
            ):
                return None
        return df.toDF("tenant_id", *self._values)

    def _numbered(self, df: DataFrame) -> DataFrame:
        position = (
            monotonically_increasing_id() if self._is_ordered else lit(0).cast("bigint")
        )
        return df.select("tenant_id", *self._values, position.alias("position"))

    def _bound_to(self, tenant_expr: str) -> str:
        """Return the parenthesized query with its parameters replaced by typed expressions."""
        since = f"TIMESTAMP_NTZ '{self._since:%Y-%m-%d}'"
        bindings = {":tenant_id": tenant_expr, ":since": since, ";": ""}
        return (
            "(\n"
            + _SQL_TOKEN_PATTERN.sub(
                lambda token: bindings.get(token[0], token[0]), self._text
            )
            + "\n)"
        )

    def _run(self, query: str, **extra_tables: DataFrame) -> DataFrame:
        """Plan a query with the tables exposed as named CTEs, leaving no temp views in the session."""
        logger.debug("Replacement query: %s", query)
        tables = self._tables | extra_tables
        if not tables:
            return self._spark.sql(query)
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return self._spark.sql(f"WITH {ctes} {escaped_query}", **tables)


def empty_export(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``UserQuery.export``."""
    return create_small_df(spark, [], "tenant_id bigint, position bigint, line string")


def _collect_tenant_ids(tenants: DataFrame) -> list[int]:
    return sorted({tenant_id for (tenant_id,) in tenants.select("tenant_id").collect()})


def _find_plan_nodes(df: DataFrame, class_name: str) -> Iterator[dict]:
    return _find_nodes(
        json.loads(df._jdf.queryExecution().analyzed().toJSON()), class_name
    )


def _find_nodes(tree: object, class_name: str) -> Iterator[dict]:
    """Recursively yield the operators or expressions of the given class in a JSON query plan."""
    if isinstance(tree, dict):
        if str(tree.get("class")).endswith(f".{class_name}"):
            yield tree
        tree = list(tree.values())
    for child in tree if isinstance(tree, list) else ():
        yield from _find_nodes(child, class_name)
