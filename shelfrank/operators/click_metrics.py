"""Click metrics for the lists shown to customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.cascade import (
    get_examined_entries,
    match_clicks,
    get_match_positions,
    aggregate_pair_feedback,
)
from shelfrank.operators.clicks import PAIR, count_clicks, with_received_date
from shelfrank.operators.lists import (
    repartition_by_customer,
    listed_products,
    never_broadcast,
    filter_active_customers,
    to_shown_lists,
)
from shelfrank.sources.files import materialize

# Both are null when the denominator is zero.
CTR = "try_divide(100D * matches, examinations) AS ctr"
AVG_CLICK_POSITION = "try_divide(position_sum, matches) AS avg_click_position"


def reward_counts(lists: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count examinations, as ``updates``, for each observed ``reward`` value."""
    return (
        match_clicks(to_shown_lists(repartition_by_customer(lists)), clicks)
        .selectExpr("sum(matches * depth - rewards) AS passed", "sum(rewards) AS taken")
        .selectExpr("stack(2, 0, passed, 1, taken) AS (reward, updates)")
        .filter("updates > 0")
    )


def position_curve(lists: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return counts, click-through rate and the share of clicks reaching each examined position."""
    positions = materialize(
        get_examined_entries(lists, clicks)
        .groupBy("ranking")
        .agg(
            F.expr("sum(examinations) AS examinations"),
            F.expr("sum(matches) AS matches"),
        ),
        "positions",
    )
    total_matches = positions.agg(F.sum("matches")).scalar()
    return positions.selectExpr("*", CTR).withColumn(
        "reach", F.col("examinations") / total_matches
    )


def product_rates(lists: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return CTR, average click position and unmatched clicks per examined or clicked product."""
    sum_cols = ("examinations", "matches", "position_sum", "matched_events", "clicks")
    return (
        aggregate_pair_feedback(lists, clicks)
        .unionByName(clicks, allowMissingColumns=True)
        .filter("product_code IS NOT NULL")
        .groupBy("product_code")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols))
        .selectExpr(
            "product_code",
            "examinations",
            "matches",
            CTR,
            AVG_CLICK_POSITION,
            "clicks - matched_events AS unmatched_events",
        )
    )


def daily_match_rate(lists: DataFrame, events: DataFrame) -> DataFrame:
    """Count matched cart events, and unmatched ones by reason, per ``received_date``."""
    clicks = count_clicks(with_received_date(events), per=("received_date",))
    customers_with_list = lists.filter("size(product_rankings) > 0").selectExpr(
        "customer_id", "true AS has_list"
    )
    listed_pairs = listed_products(repartition_by_customer(lists)).selectExpr(
        *PAIR, "true AS listed"
    )
    has_keys = "customer_id IS NOT NULL AND product_code IS NOT NULL"
    return (
        clicks.join(never_broadcast(listed_pairs), PAIR, "left")
        .groupBy("received_date", "customer_id")
        .agg(
            F.expr("sum(clicks) AS clicks"),
            F.expr(f"sum(if({has_keys}, clicks, 0)) AS keyed"),
            F.expr("sum(if(listed, clicks, 0)) AS matched"),
        )
        .join(customers_with_list, "customer_id", "left")
        .groupBy("received_date")
        .agg(
            F.expr("sum(clicks) AS cart_events"),
            F.expr("sum(clicks - keyed) AS no_key"),
            F.expr("sum(if(has_list, 0, keyed)) AS no_list"),
            F.expr("sum(if(has_list, keyed - matched, 0)) AS not_listed"),
            F.expr("sum(matched) AS matched_events"),
        )
        .selectExpr("*", "matched_events / cart_events AS match_rate")
    )


def click_totals(lists: DataFrame, events: DataFrame, group_col: str) -> DataFrame:
    """Sum cart events, matches, examinations and click positions, grouped by an event column.

    All four metrics are additive, so totals from separate batches can be summed.
    """
    clicks = count_clicks(events, per=(group_col,))
    per_click_metrics = (
        get_match_positions(
            to_shown_lists(
                repartition_by_customer(filter_active_customers(lists, clicks))
            )
        )
        .groupBy(*PAIR)
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("sum(depth) AS examinations"),
            F.expr("sum(click_position) AS position_sum"),
        )
    )
    agg_exprs = (
        F.expr(f"coalesce(sum(clicks * {name}), 0) AS {name}")
        for name in ("matches", "examinations", "position_sum")
    )
    return (
        clicks.join(never_broadcast(per_click_metrics), PAIR, "left")
        .groupBy(group_col)
        .agg(F.expr("sum(clicks) AS cart_events"), *agg_exprs)
    )
