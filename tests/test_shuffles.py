"""Test shuffle behavior and result correctness when the catalog is too large to broadcast."""

import re

import pytest

from shelfrank.jobs import JOBS
from shelfrank.operators import lists, skew
from shelfrank.operators.ranking import score_entries
from shelfrank.session import session_settings
from shelfrank.sources.shop import Shop
from shelfrank.sources.tables import MODELS
from shelfrank.streaming import batches
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples

# Only the weights or terms of a few products fit under this broadcast threshold.
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "150"}


@pytest.fixture
def plans(spark, odd_dir, store_dir, expected, written_plans, monkeypatch):
    """Provide a job runner that checks results and returns the job's write and result plans."""
    monkeypatch.setattr(lists, "LISTS_PER_SAMPLED", 2)
    monkeypatch.setattr(batches, "MAX_FILTER_ROWS", 3)

    def run_job(name):
        with session_settings(spark, SMALL_BROADCASTS):
            result_df = JOBS[name](spark, odd_dir, store_dir)
            plan_text = "".join([*written_plans, get_physical_plan(result_df)])
            assert_same_rows(collect_tuples(result_df), getattr(expected, name)())
        return plan_text

    return run_job


def parse_shuffles(plan):
    """Return the input columns and partitioning keys of each hash-partitioned shuffle."""
    return re.findall(
        r"\) Exchange\nInput.*?: (.*)\nArguments: hashpartitioning\((.*)", plan
    )


def shuffles_all_entries_for_scoring(plan):
    lookup_inputs = [
        columns for columns, keys in parse_shuffles(plan) if "key_hash#" in keys
    ]
    return any(
        "x1#" in columns and "uncertainty#" not in columns for columns in lookup_inputs
    )


def shuffles_entries_for_matching(plan):
    return any("depth#" in columns for columns, _ in parse_shuffles(plan))


def test_partial_broadcast_shuffles_only_rows_with_rare_keys(spark):
    # One of the two hot keys is missing from the lookup table.
    key_expr = "CASE id % 4 WHEN 0 THEN '0' WHEN 1 THEN 'unknown' WHEN 2 THEN string(id) END AS key"
    df = spark.range(400).selectExpr(key_expr, "id")
    lookup_df = spark.range(300).selectExpr("string(id) AS key", "-id AS value")
    with session_settings(spark, SMALL_BROADCASTS):
        partial_broadcast = skew.PartialBroadcastTable(lookup_df, "key", df.dropna())
        assert 80 < partial_broadcast.moved(df).count() <= 100
        assert_same_rows(
            collect_tuples(partial_broadcast.lookup(df)),
            collect_tuples(df.join(lookup_df, "key", "left")),
        )


@pytest.mark.parametrize("owner", ["customer_id", "string(NULL)"])
def test_scoring_preserves_entries_with_duplicate_or_null_customer_id(
    spark, odd_dir, owner
):
    shop = Shop(spark, odd_dir)
    duplicated_df = shop.lists.union(shop.lists.selectExpr(owner, "product_rankings"))
    expected_rows = collect_tuples(
        score_entries(duplicated_df, shop.customers, shop.models)
    )
    with session_settings(spark, SMALL_BROADCASTS):
        assert_same_rows(
            collect_tuples(score_entries(duplicated_df, shop.customers, shop.models)),
            expected_rows,
        )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_daily_rounds",
        "top_pick_explanation",
        "exploration_regret",
        "exploration_picks",
        "top_slots",
        "publish_named_tables",
        "exposure_concentration",
        "round_resume",
        "run_round",
        "rank_changes",
    ],
)
def test_scoring_and_matching_avoid_shuffling_all_entries(plans, name):
    plan = plans(name)
    assert parse_shuffles(plan)
    assert not shuffles_all_entries_for_scoring(plan)
    assert not shuffles_entries_for_matching(plan)


def test_round_does_not_shuffle_second_copy_of_previous_lists(plans):
    plan = plans("repeated_rounds_stability")
    assert not any("old#" in columns for columns, _ in parse_shuffles(plan))
    assert not shuffles_all_entries_for_scoring(plan)


@pytest.mark.parametrize("name", ["click_positions", "click_positions_as_shown"])
def test_first_positions_avoid_hash_aggregate_over_all_entries(plans, name):
    assert not re.search(
        r"\) HashAggregate.*\nInput.*\b(ranking|click_position)#", plans(name)
    )


def test_scoring_with_updated_models_avoids_shuffling_all_entries(plans):
    assert not shuffles_all_entries_for_scoring(plans("learn_then_rerank"))
