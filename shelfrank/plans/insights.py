"""Jobs that analyse how re-ranking and exploration affect the lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import exploration, rank_metrics
from shelfrank.operators.clicks import as_clicks, count_clicks
from shelfrank.operators.lists import filter_active_customers
from shelfrank.operators.ranking import (
    score_candidates,
    score_entries,
    with_new_ranking,
)
from shelfrank.operators.scoring import DEFAULT_ALPHA
from shelfrank.sources.shop import Shop


def alpha_sweep(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alphas: Sequence[float] = (0, 0.25, 0.5, 1, 2),
) -> DataFrame:
    """Compare alpha values by how much they reorder the lists and how they rank clicked products.

    Returns one row per alpha, aggregated over all stored lists. Use it to tune alpha for rounds.
    """
    shop = Shop(spark, data_dir, store_dir)
    scored = score_entries(shop.lists, shop.customers, shop.models)
    return exploration.compare_alphas(scored, count_clicks(shop.events), alphas)


def top_pick_explanation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Decompose each customer's top product score into feature contributions and uncertainty.

    The seven components sum to the score and explain why the product ranks first. Returns one row
    per customer with a listed product.
    """
    shop = Shop(spark, data_dir, store_dir)
    scored = score_candidates(shop.lists, shop.customers, shop.models, alpha)
    return rank_metrics.explain_top_picks(scored, shop.models)


def exploration_picks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Report which products gain or lose the top slot because of exploration.

    Returns one row per product that ranks first in any list at ``alpha`` or at alpha 0.
    """
    shop = Shop(spark, data_dir, store_dir)
    return exploration.count_top_ranked(
        score_candidates(shop.lists, shop.customers, shop.models, alpha)
    )


def exploration_regret(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alphas: Sequence[float] = (0, 0.25, 0.5, 1, 2),
    slots: int = 3,
) -> DataFrame:
    """Estimate the share of visits that lose a click because of exploration in the top slots.

    This is the short-term cost of each alpha, based on the models' own expected rewards. Returns
    one row per alpha; the regret at alpha 0 is 0.
    """
    shop = Shop(spark, data_dir, store_dir)
    scored = score_candidates(shop.lists, shop.customers, shop.models)
    return exploration.compute_regret(scored, alphas, slots)


def rank_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Measure how much re-ranking changes the list of each customer with cart events.

    Large rank changes are the ones that customers notice. Returns one row per non-empty list, with
    its moved entries, their mean displacement and the pairwise inversions.
    """
    shop = Shop(spark, data_dir, store_dir)
    active_lists = filter_active_customers(shop.lists, as_clicks(shop.events))
    scored = score_entries(active_lists, shop.customers, shop.models, alpha)
    return rank_metrics.compute_rank_changes(with_new_ranking(scored))


def clicked_product_improvement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Report whether re-ranking improves each product's rank for the customers who clicked it.

    Returns one row per product clicked in a list. Each customer counts once, and a positive
    improvement is a move towards the top.
    """
    shop = Shop(spark, data_dir, store_dir)
    clicks = count_clicks(shop.events)
    scored = score_entries(
        filter_active_customers(shop.lists, clicks), shop.customers, shop.models, alpha
    )
    clicked_products = rank_metrics.compute_round_outcome(
        with_new_ranking(scored), clicks
    ).filter("takers > 0")
    return clicked_products.selectExpr(
        "product_code",
        "takers AS customers",
        "improved",
        "worsened",
        "improvement / takers AS avg_improvement",
    )


def exposure_concentration(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    slots: int = 3,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Compare the concentration of top-slot exposure in the stored and re-ranked lists.

    Returns one row per ordering. ``gini`` is 0 if all products with a model are shown equally
    often, and approaches 1 if a few products fill every slot.
    """
    shop = Shop(spark, data_dir, store_dir)
    scored = score_entries(shop.lists, shop.customers, shop.models, alpha)
    return rank_metrics.compute_exposure_distribution(
        shop.lists, scored, shop.models, slots
    )
