"""Transitive closure of the organization hierarchy, which may contain cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfsync.storage.scratch import materialize


def ancestry(organizations: DataFrame) -> DataFrame:
    """Return each ``org_id`` with every known, reachable ``ancestor_id`` and the minimum ``steps``.

    An organization is its own ancestor at 0 steps. Each iteration doubles the depth covered by
    extending from the farthest ancestor found so far, which is unique (pointer jumping). The search
    terminates on cycles because they yield no new ancestors.
    """
    known_orgs = organizations.select(col("org_id").alias("parent_org_id"))
    self_pairs = organizations.select(
        "org_id", col("org_id").alias("ancestor_id"), lit(0)
    )
    parents = (
        organizations.filter(col("org_id") != col("parent_org_id"))
        .join(known_orgs, "parent_org_id", "left_semi")
        .select("org_id", "parent_org_id", lit(1))
    )
    pairs = materialize(
        self_pairs.union(parents).toDF("org_id", "ancestor_id", "steps"), "ancestry"
    )
    depth = 1
    while not (frontier := pairs.filter(col("steps") == depth)).isEmpty():
        extended_pairs = (
            frontier.select("org_id", col("ancestor_id").alias("via"))
            .join(pairs.withColumnRenamed("org_id", "via"), "via")
            .select("org_id", "ancestor_id", col("steps") + depth)
        )
        grouped = pairs.union(extended_pairs).groupBy("org_id", "ancestor_id")
        pairs = materialize(grouped.agg(F.min("steps").alias("steps")), "ancestry")
        depth *= 2
    return pairs
