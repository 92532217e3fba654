"""Test the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest

from shelfrank.jobs import JOBS
from shelfrank.operators.clicks import count_clicks
from shelfrank.operators.learning import learn, list_feedback
from shelfrank.operators.scoring import compute_product_weights
from shelfrank.plans import phases
from shelfrank.sources.shop import Shop
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples


@pytest.fixture
def plan(spark, odd_dir, no_broadcast):
    return lambda name: get_physical_plan(JOBS[name](spark, odd_dir))


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "learn_then_rerank",
        "top_pick_explanation",
        "click_positions",
        "click_match_rate",
        "product_click_rates",
        "engagement_model",
        "alpha_sweep",
        "rank_changes",
        "holdout_calibration",
        "missing_references",
    ],
)
def test_result_plans_avoid_unscalable_operators(plan, name):
    forbidden = "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython"
    assert not re.findall(forbidden, plan(name))


@pytest.mark.parametrize(
    "name, tables",
    [
        ("run_round", 3),
        ("publish_named_tables", 6),
        ("upsert_rankings", 3),
        ("merge_weight_updates", 1),
        ("learn_with_new_products", 3),
    ],
)
def test_write_plans_avoid_unscalable_operators(plan, written_plans, name, tables):
    plan(name)
    assert len(written_plans) >= tables
    assert not re.findall(
        "Broadcast|CartesianProduct|BatchEvalPython", "".join(written_plans)
    )
    # Only the metrics row, which is written last, is aggregated in a single partition.
    assert "SinglePartition" not in "".join(written_plans[:tables])


def test_round_reads_events_and_scores_lists_once(plan, written_plans):
    plan("run_round")
    assert sum("user_id" in plan_text for plan_text in written_plans) == 1
    assert parse_plan_operators("".join(written_plans)).count("ArrowEvalPython") == 1


def test_round_with_few_events_inverts_only_listed_models(
    spark, odd_dir, expected, written_plans, monkeypatch
):
    monkeypatch.setattr(phases, "MODELS_PER_ACTIVE_LIST", 0)
    assert_same_rows(
        collect_tuples(JOBS["run_round"](spark, odd_dir)), expected.run_round()
    )
    assert (
        "LeftSemi"
        in written_plans[1].partition("ArrowEvalPython")[2].partition("\n\n")[0]
    )


def test_models_are_inverted_once_before_join_with_lists(plan):
    (inversion_input,) = re.findall(r"\) ArrowEvalPython\n(.*)", plan("ucb_scores"))
    assert "customer_id" not in inversion_input


def test_feedback_scans_each_table_once(spark, odd_dir, no_broadcast):
    shop = Shop(spark, odd_dir)
    feedback_df = list_feedback(shop.lists, count_clicks(shop.events), shop.customers)
    feedback_df.collect()
    assert (
        get_physical_plan(feedback_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 3
    )


def test_estimating_weights_size_skips_training_and_inversion(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    feedback_df = list_feedback(shop.lists, count_clicks(shop.events), shop.customers)
    key_length_df = compute_product_weights(learn(shop.models, feedback_df)).selectExpr(
        "max(length(product_code))"
    )
    assert not re.findall(
        "Join|Python", " ".join(parse_plan_operators(get_physical_plan(key_length_df)))
    )


def test_top_slots_applies_window_group_limit_before_shuffle(plan):
    assert parse_plan_operators(plan("top_slots")).count("WindowGroupLimit") == 2


def test_scans_prune_unused_columns(plan):
    assert "ReadSchema: struct<user_id:string,item_id:string>" in plan(
        "reward_histogram"
    )
    assert "a_i" not in plan("rerank_cold_start")


def test_filters_are_pushed_down_to_scans(plan):
    assert "EqualTo(surface,search)" in plan("search_rerank")
    assert "LessThan(received_ts,2025-03-08T00:00)" in plan("holdout_calibration")
