"""Metrics for the effect of the exploration parameter alpha on rankings and rewards.

Entries are scored once, with alpha 1, and shuffled once. Each additional alpha only requires an
in-row array sort per list or request.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import algebra
from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.functions.ordering import sort_key_struct
from shelfrank.operators.clicks import with_matches
from shelfrank.operators.lists import repartition_by_customer
from shelfrank.operators.requests import score_requests
from shelfrank.operators.scoring import alpha_literal


def compare_alphas(
    scored_entries: DataFrame, clicks: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Compute mean absolute rank change, distinct top products and mean click position per alpha."""
    return _aggregate_per_alpha(
        _rerank_entries(scored_entries, clicks, alphas),
        alphas,
        "avg(abs(bigint(ranking) - new_ranking)) AS avg_rank_change",
        "count(DISTINCT if(new_ranking = 1, product_code, NULL)) AS top_products",
        "try_divide(sum(clicks * new_ranking), sum(clicks)) AS avg_click_position",
    )


def mean_reciprocal_rank(
    scored_entries: DataFrame, clicks: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Compute ``mrr`` per alpha: the mean of 1 / new position over clicks on listed products."""
    mrr_sql = "try_divide(sum(clicks / new_ranking), sum(clicks)) AS mrr"
    return _aggregate_per_alpha(
        _rerank_entries(scored_entries, clicks, alphas), alphas, mrr_sql
    )


def compute_regret(
    scored_candidates: DataFrame, alphas: Sequence[float], top_k: int
) -> DataFrame:
    """Compute the mean top-k click probability and the regret against the optimal order per alpha.

    In the cascade model a list is clicked with probability 1 - prod(1 - w), where w is the expected
    reward of each product shown, clipped to [0, 1]. Ranking by descending w is optimal.
    """

    def click_probability_sql(rewards: str) -> str:
        no_click_reducer = "(so_far, w) -> so_far * (1 - least(greatest(w, 0D), 1D))"
        return (
            f"(1 - aggregate(slice({rewards}, 1, {top_k:d}), 1D, {no_click_reducer}))"
        )

    lists = _rank_per_alpha(
        scored_candidates, "customer_id", alphas, "raw_score"
    ).selectExpr(
        "alpha",
        f"{click_probability_sql('ordered.raw_score')} AS chance",
        f"{click_probability_sql('sort_array(ordered.raw_score, false)')} AS best_chance",
    )
    return _aggregate_per_alpha(
        lists,
        alphas,
        "count(chance) AS lists",
        "avg(chance) AS click_chance",
        "avg(best_chance - chance) AS regret",
    )


def replay_click_rate(
    requests: DataFrame,
    weights: DataFrame,
    alphas: Sequence[float],
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Estimate the click-through rate per alpha by replaying the output of ``distinct_requests``.

    The rate only counts requests whose first shown product is also ranked first under that alpha.
    """
    logged = requests.selectExpr("*", "get(candidates, 0) AS first_shown")
    scored = score_requests(logged, weights, features=features).selectExpr(
        "*",
        "product_code = first_shown AS agreed",
        "product_code = clicked_item AS taken",
    )
    ranked = _rank_per_alpha(scored, "request_id", alphas, "agreed", "taken")
    counts = _aggregate_per_alpha(
        ranked.selectExpr("alpha", "ordered[0] AS pick"),
        alphas,
        "count(pick) AS requests",
        "count_if(pick.agreed) AS agreed",
        "count_if(pick.agreed AND pick.taken) AS taken",
    )
    return counts.selectExpr("*", "try_divide(100D * taken, agreed) AS replay_ctr")


def count_top_ranked(scored_candidates: DataFrame) -> DataFrame:
    """Count the lists where each product ranks first by UCB score, by raw score, and by UCB only."""
    count_cols = ("ucb_picks", "greedy_picks", "exploring_picks")
    unpivot_sql = "stack(2, ucb, 1, 0, int(ucb != greedy), greedy, 0, 1, 0)"
    return (
        repartition_by_customer(scored_candidates)
        .groupBy("customer_id")
        .agg(
            F.expr(f"min({sort_key_struct('ucb_score')}).product_code AS ucb"),
            F.expr(f"min({sort_key_struct('raw_score')}).product_code AS greedy"),
        )
        .selectExpr(f"{unpivot_sql} AS (product_code, {', '.join(count_cols)})")
        .groupBy("product_code")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def _explode_alphas(alphas: Sequence[float]) -> str:
    """Build SQL that explodes each row into one row per distinct alpha."""
    return (
        f"explode({algebra.vector(map(alpha_literal, dict.fromkeys(alphas)))}) AS alpha"
    )


def _rank_per_alpha(
    scored: DataFrame, group_col: str, alphas: Sequence[float], *extra_cols: str
) -> DataFrame:
    """Rank the products of each list or request for every ``alpha``.

    The ``ordered`` array holds the products and their ``extra_cols`` by descending score.
    """
    fields = dict.fromkeys(["product_code", "raw_score", "uncertainty", *extra_cols])
    sort_key = sort_key_struct(
        "(e.raw_score + alpha * e.uncertainty)",
        *(f"e.{name}" for name in extra_cols),
        product="e.product_code",
    )
    return (
        scored.repartition(group_col)
        .groupBy(group_col)
        .agg(F.collect_list(F.struct(*fields)).alias("entries"))
        .selectExpr("entries", _explode_alphas(alphas))
        .selectExpr(
            "alpha", f"sort_array(transform(entries, e -> {sort_key})) AS ordered"
        )
    )


def _rerank_entries(
    scored_entries: DataFrame, clicks: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Compute each entry's ``new_ranking`` for every ``alpha``.

    A product's ``clicks`` are attributed to its first occurrence. Duplicate entries of a product
    have the same score, so they are adjacent after sorting.
    """
    matched = with_matches(scored_entries, clicks)
    is_duplicate = "get(ordered, index - 1).product_code = entry.product_code"
    return (
        _rank_per_alpha(matched, "customer_id", alphas, "ranking", "matches")
        .selectExpr("*", "posexplode_outer(ordered) AS (index, entry)")
        .selectExpr(
            "alpha",
            "entry.product_code",
            "entry.ranking",
            "index + 1 AS new_ranking",
            f"if({is_duplicate}, 0, entry.matches) AS clicks",
        )
    )


def _aggregate_per_alpha(
    df: DataFrame, alphas: Sequence[float], *agg_exprs: str
) -> DataFrame:
    """Evaluate SQL aggregates per ``alpha``, padding with null rows so that every alpha appears."""
    alpha_rows = df.sparkSession.sql(f"SELECT {_explode_alphas(alphas)}")
    padded = df.unionByName(alpha_rows, allowMissingColumns=True)
    return padded.groupBy("alpha").agg(*map(F.expr, agg_exprs))
