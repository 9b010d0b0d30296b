"""Tests that joins and row numbering stay correct and keep partitions balanced under key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableprep.operators import joins, ordering
from tableprep.session import create_small_df
from tests.support import assert_rows_equal, get_physical_plan, rows, settings, values


def largest_partition_fraction(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows duplicate one hot key and a quarter have null keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id END AS key"
    return spark.range(0, 8000, 1, 32).selectExpr(key_expr)


@pytest.fixture
def names(spark):
    return spark.range(4000).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_uses_shuffle_join_with_salted_hot_keys(
    as_if_large, skewed, names, how
):
    joined = joins.lookup_join(skewed, names, ["key"], how)
    assert_rows_equal(joined, rows(skewed.join(names, "key", how)))
    assert "Broadcast" not in get_physical_plan(joined)
    assert (
        largest_partition_fraction(joined)
        < 0.3
        < largest_partition_fraction(skewed.join(names, "key", how))
    )


def simulate_shuffle_output_loss(spark) -> None:
    """Simulate executor loss by removing one map output per shuffle, forcing Spark to recompute it."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().values().iterator()
    while shuffles.hasNext():
        if (shuffle := shuffles.next()).numAvailableMapOutputs():
            shuffle.removeMapOutput(0, server_id)


def test_salting_is_deterministic_when_task_is_recomputed(
    spark, as_if_large, skewed, names
):
    joined = joins.lookup_join(skewed, names, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    first_run = rows(joined)
    simulate_shuffle_output_loss(spark)
    assert_rows_equal(joined, first_run)


def test_large_lookup_handles_unskewed_and_empty_input(as_if_large, names):
    assert joins.lookup_join(names.select("key"), names, ["key"]).count() == 4000
    assert joins.lookup_join(names.select("key").limit(0), names, ["key"]).count() == 0


def test_bucketed_lookup_is_not_shuffled_and_partitions_stay_balanced(
    spark, skewed, names
):
    bucketed = joins.store_in_buckets(names, "key", size_bytes=20 * joins.BUCKET_BYTES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for left_df in (skewed, names.select("key")):
            joined = joins.bucket_join(left_df, bucketed, "key")
            plan = get_physical_plan(joined)
            assert plan.count(" Exchange ") == 1 and "20 out of 20" in plan
            assert_rows_equal(joined, rows(left_df.join(names, "key")))
            assert largest_partition_fraction(joined) < 0.3


def test_small_lookup_is_broadcast(skewed, names):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(skewed, names, ["key"])
    )


def test_lookup_size_includes_string_bytes(spark):
    assert joins.measure_bytes(spark.range(10).selectExpr("repeat('é', 1000)")) > 20_000
    assert joins.measure_bytes(spark.range(0)) == 0


def test_conflicting_column_names_get_suffix(as_if_large, skewed, names):
    left_df = skewed.selectExpr(
        "key", "'mine' AS Name", "0 AS name_right", "1 AS _salt"
    )
    joined = joins.lookup_join(left_df, names, ["key"], "inner")
    assert joined.columns == ["key", "Name", "name_right", "_salt", "name_right_"]
    assert set(rows(joined.where("key = 7"))) == {(7, "mine", 0, 1, "7")}


def test_mismatched_join_key_types_are_rejected(skewed, names):
    with pytest.raises(ValueError, match="cast"):
        joins.lookup_join(skewed.selectExpr("int(key) AS key"), names, ["key"])


def test_flag_membership_does_not_fan_out_on_duplicate_keys(spark, skewed):
    flagged = joins.flag_membership(
        spark.range(5, 8).toDF("key"), skewed, "key", "listed"
    )
    assert_rows_equal(flagged, [(5, True), (6, False), (7, True)])


def test_latest_per_key_deduplicates_and_ranks_null_dates_last(spark):
    records = [
        (1, "b", 1, "x"),
        (1, "b", 2, "y"),
        (1, None, 9, "z"),
        (2, None, 3, None),
    ]
    df = create_small_df(spark, records * 2, "key int, day string, id int, note string")
    assert_rows_equal(
        joins.latest_per_key(df, ["key"], ["day", "id"]), [records[1], records[3]]
    )


def test_row_numbers_are_consecutive_and_output_is_sorted(as_if_large, skewed):
    keys = values(skewed, "key")
    expected = sorted(filter(None, keys), reverse=True) + [None] * keys.count(None)
    numbered = ordering.add_row_numbers(skewed, [F.desc_nulls_last("key")])
    assert rows(numbered) == list(enumerate(expected, start=1))
    assert largest_partition_fraction(numbered) < 0.3


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    counts_df = spark.range(600).selectExpr(
        "int(id % 3) AS column_no", "-id AS value", "id % 5 AS w"
    )
    totals = ordering.add_running_totals(counts_df, ["value"], ["w"])
    assert get_physical_plan(totals).count(" Exchange ") == 1
    assert largest_partition_fraction(totals) < 0.2
    actual = totals.toPandas().sort_values("value")
    weights = actual.groupby("column_no").w
    assert len(actual) == 600
    assert (actual.w_before == weights.cumsum() - actual.w).all()
    assert (actual.w_total == weights.transform("sum")).all()


def test_duplicate_indexing_is_distributed_across_partitions(
    as_if_large, skewed, monkeypatch
):
    monkeypatch.setattr(ordering, "COPIES_PER_CHUNK", 70)
    key_counts = Counter(values(skewed, "key"))
    numbered = ordering.add_duplicate_index(skewed)
    assert_rows_equal(
        numbered, [(key, i) for key, count in key_counts.items() for i in range(count)]
    )
    assert largest_partition_fraction(numbered) < 0.3


def test_only_heavily_duplicated_rows_are_shuffled_twice(
    as_if_large, skewed, monkeypatch
):
    monkeypatch.setattr(ordering, "COPIES_PER_CHUNK", 70)
    numbered = ordering.add_duplicate_index(skewed)
    numbered.collect()
    final_plan = get_physical_plan(numbered).partition("== Initial Plan ==")[0]
    assert final_plan.count("- Exchange ") == 2 and "ReusedExchange" in final_plan
    assert (
        f"> {ordering.COPIES_PER_CHUNK})"
        in final_plan.partition("REPARTITION_BY_NUM")[2]
    )
