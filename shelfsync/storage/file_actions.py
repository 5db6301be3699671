"""Distribute per-file operations across executors."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsync.session import get_shuffle_partitions
from shelfsync.storage.scratch import materialize
from shelfsync.tasks.files import extend_rows


def for_each_file(
    files_df: DataFrame, action: Callable[[dict], dict], returns: str | None = None
) -> DataFrame:
    """Eagerly run an action on each row and append the columns declared in ``returns``.

    The result is materialized, so reading it does not rerun the action. A task retry does, so the
    action must be idempotent.
    """
    added_fields = StructType.fromDDL(returns).fields if returns else []
    schema = StructType([*files_df.schema.fields, *added_fields])
    spark = files_df.sparkSession
    # Round-robin from a single partition, so files share a task only if they outnumber the tasks.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    distributed_df = files_df.coalesce(1).repartition(num_tasks)
    result_df = distributed_df.mapInArrow(
        partial(extend_rows, action, to_arrow_schema(schema)), schema
    )
    return materialize(result_df, "file-results")
