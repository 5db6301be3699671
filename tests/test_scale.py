"""Scalability tests: efficient query plans and skew handling for hot keys."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shelfsync.jobs import discover_jobs
from shelfsync.operators import skew
from shelfsync.operators.components import connected_components
from shelfsync.operators.sequences import OrderedSequences
from shelfsync.operators.skew import (
    ALL_KEYS,
    HOT_KEY_SETTING,
    MAX_LISTED_KEYS,
    broadcast_if_small,
    hot_keys,
    join_with_hot_key_split,
    join_salted,
    join_aggregated,
)
from shelfsync.plans.feeds import add_feed, delete_feed
from shelfsync.plans.steps import distinct_numbers
from shelfsync.tasks.matrices import GROUPS_PER_PRODUCT, count_together
from tests.support import (
    assert_matches_spec,
    get_executed_plan,
    session_settings,
    override_shared_folder,
    collect_sorted_tuples,
)

# Treat keys with only a few rows as hot, and stop AQE from coalescing their range partitions.
LOW_SKEW_THRESHOLD_CONF = {
    HOT_KEY_SETTING: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SKEW_HANDLING_JOBS = [
    "duplicate_bib_clusters",
    "shared_numbers",
    "item_status_intervals",
    "loss_episodes",
    "history_breaks",
    "unsyncable_titles",
    "sorted_feed",
]


def make_skewed_df(spark, num_rows: int):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=8).select(key.alias("key"), "id")


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.fixture
def full_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("job", [add_feed, delete_feed, distinct_numbers])
def test_feed_plans_avoid_python_udfs_windows_and_nested_loop_joins(
    spark, sample, full_plans, job
):
    plan = get_executed_plan(job(spark, sample))
    assert not re.search(
        "Python|Arrow|Window|NestedLoop|Cartesian|SinglePartition", plan
    )
    assert 1 <= len(find_file_scans(plan, "item_records")) <= 2


def test_add_feed_pushes_down_filters_and_prunes_columns(spark, sample, full_plans):
    plan = get_executed_plan(add_feed(spark, sample, tenant_id=203))
    (history_scan,) = find_file_scans(plan, "item_history")
    assert "GreaterThanOrEqual(changed_at,2025-03-10T00:00)" in history_scan
    assert "In(old_item_status, [10,11,7])" in history_scan
    assert (
        "struct<item_id:bigint,old_item_status:bigint,changed_at:timestamp_ntz>"
        in history_scan
    )
    assert "struct<bib_id:bigint>" in find_file_scans(plan, "bibs")[0]
    assert "EqualTo(parent_org_id,203)" in find_file_scans(plan, "organizations")[0]
    assert all(
        "In(branch_id, [" in scan for scan in find_file_scans(plan, "item_records")
    )


def test_both_feeds_share_one_control_numbers_scan(spark, sample, full_plans):
    assert (
        len(
            find_file_scans(
                get_executed_plan(distinct_numbers(spark, sample)), "control_numbers"
            )
        )
        == 1
    )


def test_task_emits_one_cooccurrence_count_per_pair():
    member_batches = [[[5, 9]] * GROUPS_PER_PRODUCT + [[1, 5, 7]], [[5, 9], [1]]]
    (counts,) = count_together(
        pa.record_batch({"members": members}) for members in member_batches
    )
    assert {(row["a"], row["b"]): row["shared"] for row in counts.to_pylist()} == {
        **dict.fromkeys([(1, 5), (1, 7), (5, 7), (7, 7)], 1),
        **dict.fromkeys([(5, 9), (9, 9)], GROUPS_PER_PRODUCT + 1),
        (1, 1): 2,
        (5, 5): GROUPS_PER_PRODUCT + 2,
    }


def test_sampling_detects_only_hot_keys(spark):
    assert hot_keys(make_skewed_df(spark, 600_000), "key") == [0]
    assert hot_keys(make_skewed_df(spark, 60_000), "key") == []


def test_hot_key_is_sorted_across_multiple_partitions(spark):
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        ordered_df = OrderedSequences.of(
            make_skewed_df(spark, 9000), "key", ["id"], ["id"]
        ).rows()
        hot_key_rows = (
            ordered_df.withColumn("task", spark_partition_id())
            .filter("key = 0")
            .collect()
        )
    assert len({row.task for row in hot_key_rows}) == 8
    for row in hot_key_rows:
        assert row.position == row.id // 3 + 1
        assert row.previous == ((row.id - 3,) if row.id > 0 else None)
        assert row.following == ((row.id + 3,) if row.id < 8997 else None)


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_splitting_hot_keys_preserves_results(spark, awkward, name):
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        result_df = discover_jobs()[name](spark, awkward)
        assert_matches_spec(result_df, name, awkward)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_split_join_matches_plain_join(spark, how):
    skewed_df = make_skewed_df(spark, 90).union(
        spark.sql("VALUES (NULL, 1), (NULL, 2)")
    )
    lookup_df = spark.range(0, 90, 2).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = join_with_hot_key_split(skewed_df, lookup_df, "key", how)
        assert "Union" in get_executed_plan(joined_df)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed_df.join(lookup_df, "key", how)
        )


def test_join_aggregated_triggers_aqe_skew_join_unlike_plain_join(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, conf):
        skewed_df = make_skewed_df(spark, 60_000)
        counts_df = skewed_df.groupBy("key").count()
        assert "skew=true" not in get_executed_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in get_executed_plan(
            join_aggregated(skewed_df, counts_df, "key")
        )


def test_broadcasts_only_small_tables_when_auto_broadcast_is_disabled(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_rows, is_broadcast in [(1000, True), (3_000_000, False)]:
            joined_df = spark.range(10).join(
                broadcast_if_small(spark.range(num_rows)), "id"
            )
            assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_detects_hot_key_in_highly_compressed_file(spark, tmp_path):
    spark.range(2_000_000).select(lit(7).alias("key")).write.parquet(
        str(tmp_path / "keys")
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert hot_keys(spark.read.parquet(str(tmp_path / "keys")), "key") == [7]


def test_splits_all_keys_when_hot_key_count_exceeds_limit(spark):
    num_keys = MAX_LISTED_KEYS + 10
    df = spark.range(num_keys * 5).select((col("id") % num_keys).alias("key"), "id")
    lookup_df = spark.range(1, num_keys).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert hot_keys(df, "key") == ALL_KEYS
        joined_df = join_with_hot_key_split(df, lookup_df, "key", "left")
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            df.join(lookup_df, "key", "left")
        )
        ordered_df = OrderedSequences.of(df, "key", ["id"], ["id"]).rows()
        assert collect_sorted_tuples(ordered_df, "id", "position") == [
            (i, i // num_keys + 1) for i in range(num_keys * 5)
        ]


def test_hot_key_with_many_lookup_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    skewed_df = make_skewed_df(spark, 90)
    lookup_df = spark.range(3).select(
        lit(0).cast("long").alias("key"), col("id").alias("value")
    )
    with session_settings(
        spark, LOW_SKEW_THRESHOLD_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join_with_hot_key_split(skewed_df, lookup_df, "key")
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert joined_df.count() == 90


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    skewed_df = make_skewed_df(spark, 300).union(spark.sql("SELECT NULL, -1"))
    lookup_df = spark.range(0, 300, 2).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    joined_df = join_salted(skewed_df, lookup_df, "key", "id", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark, 9000)
    with session_settings(
        spark, LOW_SKEW_THRESHOLD_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join_salted(
            skewed_df, skewed_df.groupBy("key").count(), "key", "id"
        )
        hot_key_rows = (
            joined_df.withColumn("task", spark_partition_id())
            .filter("key = 0")
            .collect()
        )
    assert len(hot_key_rows) == 3000 and len({row.task for row in hot_key_rows}) >= 4


def test_connected_components_cleans_up_intermediate_scratch_data(spark, tmp_path):
    edges_df = spark.range(2000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    with override_shared_folder(spark, tmp_path):
        labels_df = connected_components(edges_df.repartition(8))
    assert (labels_df.count(), labels_df.select("leader").distinct().count()) == (
        2001,
        1,
    )
    assert [path.name.split("-")[0] for path in tmp_path.glob("*/*")] == ["components"]
