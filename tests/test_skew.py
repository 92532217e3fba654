"""Test that skew from hot keys or duplicate rows is mitigated without changing results."""

import pytest
from pyspark.sql import functions as F

from shelfrank.jobs import JOBS
from shelfrank.operators import purchases, skew
from shelfrank.session import session_settings
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def eight_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        yield


@pytest.fixture
def log(spark):
    """Return skewed rows: a third share one key and time, and another third have a null key."""
    return spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'copied' WHEN 1 THEN string(id % 1000) END AS key",
        "if(id % 3 = 0, 0, pmod(xxhash64(id), 5000)) AS time",
        "xxhash64(id, 1) AS row_id",
    )


def max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_slices_are_small_and_ordered(log):
    sliced_df = skew.with_slices(log, "key", ["time"])
    out_of_order_expr = (
        "slice < lag(slice) OVER (PARTITION BY key ORDER BY place) AS back"
    )
    assert sliced_df.count() == NUM_ROWS
    assert max_group_size(sliced_df, "key", "slice") < NUM_ROWS / 8
    assert sliced_df.selectExpr(out_of_order_expr).filter("back").isEmpty()


def test_row_numbers_and_running_max_match_window_functions(log):
    numbered_df = skew.number_rows(log, "key", ["time"], "number")
    running_max_df = skew.running_max(
        log, "key", ["time"], F.expr("nullif(row_id % 99, 0)"), "most"
    )
    window = "OVER (PARTITION BY key ORDER BY time, row_id)"
    assert set(collect_tuples(numbered_df)) == set(
        collect_tuples(log.selectExpr("*", f"row_number() {window}"))
    )
    expected_df = log.selectExpr("*", f"max(nullif(row_id % 99, 0)) {window}")
    assert set(collect_tuples(running_max_df)) == set(collect_tuples(expected_df))


def test_hot_customer_key_is_ranked_in_slices_without_truncation(spark, monkeypatch):
    lines_df = spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        "id AS transaction_id",
        "1 AS line_no",
        "if(id % 3 = 0, 'guest', string(id % 999)) AS customer_id",
        "string(id) AS product_code",
        "int(id % 7) - 1 AS quantity",
    )
    max_slice_sizes = []
    original_with_slices = skew.with_slices

    def with_slices_spy(*args):
        sliced_df = original_with_slices(*args)
        max_slice_sizes.append(max_group_size(sliced_df, "customer_id", "slice"))
        return sliced_df

    monkeypatch.setattr(skew, "with_slices", with_slices_spy)
    rank_expr = "row_number() OVER (PARTITION BY customer_id ORDER BY quantity DESC, product_code)"
    expected_df = lines_df.selectExpr(
        "customer_id", rank_expr, "product_code", "quantity"
    )
    assert set(collect_tuples(purchases.rank_by_units(lines_df))) == set(
        collect_tuples(expected_df)
    )
    assert 0 < max(max_slice_sizes) < NUM_ROWS / 8


def test_salting_splits_duplicates_and_replicates_only_hot_keys(log):
    non_null_df = log.filter("key IS NOT NULL")
    lookup_df = non_null_df.select("key").distinct()
    salter = skew.KeySalter(log, "key")
    salted_df = salter.spread(non_null_df, by="time")
    replicated_df = salter.replicate(lookup_df)
    assert (
        max_group_size(salted_df, "key", "lane")
        < max_group_size(non_null_df, "key") / 4
    )
    assert collect_tuples(
        replicated_df.filter("lane > 0").select("key").distinct()
    ) == [("copied",)]
    assert salted_df.join(replicated_df, ["key", "lane"]).count() == non_null_df.count()


def test_lookup_spreads_duplicates_across_partitions_without_aqe(
    spark, log, no_broadcast
):
    lookup_df = log.groupBy("key").count().filter("key != '1'")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.lookup_with_copies(log, lookup_df, ["key"])
        assert (
            max_group_size(joined_df.withColumn("task", F.spark_partition_id()), "task")
            < NUM_ROWS / 5
        )
        assert_same_rows(
            collect_tuples(joined_df),
            collect_tuples(log.join(lookup_df, "key", "left")),
        )


def test_lookup_matches_int_and_bigint_join_keys(spark):
    lookup_df = spark.sql(
        "VALUES (1L, 'one'), (5000000000L, 'too wide') AS t(key, value)"
    )
    assert collect_tuples(
        skew.lookup(spark.sql("SELECT 1 AS key"), lookup_df, ["key"])
    ) == [(1, "one")]


def test_lookup_allows_aqe_skew_join_adjacent_to_aggregation(spark, log, no_broadcast):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_skew_thresholds):
        joined_df = skew.lookup(log, log.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.max("count"), F.max("row_id"))
        assert {row[0]: row[1] for row in totals_df.collect()}["copied"] == NUM_ROWS / 3
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize(
    "threshold, key_length, broadcast",
    [("4KB", 10, True), ("4k", 1000, False), ("-1", 10, False)],
)
def test_lookup_table_is_broadcast_only_below_threshold(
    spark, log, threshold, key_length, broadcast
):
    lookup_df = spark.range(300).selectExpr(
        f"lpad(id, {key_length}, '0') AS key", "id AS value"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "Broadcast" in get_physical_plan(skew.lookup_numbers(log, lookup_df, "key"))
        ) == broadcast


@pytest.mark.parametrize(
    "name",
    [
        "click_positions",
        "click_positions_as_shown",
        "cascade_rewards",
        "online_prediction_error",
    ],
)
def test_large_table_plans_match_reference_results(
    spark, odd_dir, expected, no_broadcast, monkeypatch, name
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_LANE", 5)
    assert_same_rows(
        collect_tuples(JOBS[name](spark, odd_dir)), getattr(expected, name)()
    )
