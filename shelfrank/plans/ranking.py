"""Jobs that score and rank customer product lists."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.context import SHOP_FEATURES
from shelfrank.operators.catalog_search import top_products
from shelfrank.operators.clicks import as_clicks, count_clicks
from shelfrank.operators.learning import learn, list_feedback
from shelfrank.operators.lists import (
    RANKABLE,
    slice_page,
    list_entries,
    filter_active_customers,
)
from shelfrank.operators.ranking import (
    select_top_candidates,
    build_entry_contexts,
    score_candidates,
    score_entries,
    with_new_ranking,
)
from shelfrank.operators.scoring import DEFAULT_ALPHA, with_default_score
from shelfrank.plans.phases import rerank_phase
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import new_run_id

ENTRY_COLUMNS = ("customer_id", "ranking", "product_code")
SLOT_COLUMNS = ("customer_id", "slot", "product_code", "ucb_score")


def rerank_and_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
    alpha: float = DEFAULT_ALPHA,
    active_only: bool = True,
) -> DataFrame:
    """Re-rank the lists of customers with cart events and merge them into the list table.

    Returns every entry of the stored table. If ``active_only`` is false, all lists are re-ranked.
    """
    shop = Shop(spark, data_dir, store_dir)
    selected = as_clicks(shop.events) if active_only else shop.lists
    rerank_phase(
        shop,
        f"{run_id or new_run_id()}/rerank",
        selected if active_only else None,
        alpha,
    )
    flags = selected.select("customer_id").distinct().selectExpr("*", "true AS chosen")
    return list_entries(shop.lists.join(flags, "customer_id", "left")).selectExpr(
        *ENTRY_COLUMNS, "chosen IS NOT NULL AS reranked"
    )


def context_vectors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode the lists of customers with cart events and add each entry's context vector x.

    These are the exact model inputs. Two flags distinguish a real 0 from one imputed for a
    missing customer or product row.
    """
    shop = Shop(spark, data_dir, store_dir)
    active_lists = filter_active_customers(shop.lists, as_clicks(shop.events))
    return build_entry_contexts(active_lists, shop.customers, shop.models).select(
        *ENTRY_COLUMNS, *SHOP_FEATURES.terms, "has_customer_row", "has_product_row"
    )


def ucb_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Compute the expected reward, uncertainty and UCB score of every list entry.

    All stored lists are scored in their stored order, including null, duplicate and unknown
    products.
    """
    shop = Shop(spark, data_dir, store_dir)
    scored = score_entries(shop.lists, shop.customers, shop.models, alpha)
    return scored.select(*ENTRY_COLUMNS, "raw_score", "uncertainty", "ucb_score")


def top_slots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    slots: int = 3,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Select the top ``slots`` distinct products of each list, for placements with limited space.

    Returns one row per customer and slot. Shorter lists yield fewer rows, and ties never add rows.
    """
    shop = Shop(spark, data_dir, store_dir)
    scored = score_candidates(shop.lists, shop.customers, shop.models, alpha)
    return select_top_candidates(scored, slots).select(*SLOT_COLUMNS)


def list_page(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first: int = 6,
    last: int = 10,
) -> DataFrame:
    """Slice every list to a range of positions, by default the second page of five entries.

    Returns one row per customer. Both bounds are inclusive, and gaps in positions are preserved.
    """
    return slice_page(Shop(spark, data_dir, store_dir).lists, first, last)


def learn_then_rerank(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Update the models from cart events on the displayed lists, then re-rank those lists.

    Nothing is persisted, so this is a dry run for a batch of events. Returns one row per list
    entry for customers with events.
    """
    shop = Shop(spark, data_dir, store_dir)
    clicks = count_clicks(shop.events)
    active_lists = filter_active_customers(shop.lists.filter(RANKABLE), clicks)
    models = learn(shop.models, list_feedback(active_lists, clicks, shop.customers))
    scored = score_entries(active_lists, shop.customers, models, alpha)
    ranked = with_new_ranking(scored)
    return ranked.select("customer_id", "new_ranking", "product_code", "ucb_score")


def rerank_cold_start(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank every list with the untrained model, as a baseline for the learned ranking.

    Under the initial model the score is the norm of x. Returns one row per entry, with its old and
    new position.
    """
    shop = Shop(spark, data_dir, store_dir)
    scored = with_default_score(
        build_entry_contexts(shop.lists, shop.customers, shop.models)
    )
    return with_new_ranking(scored).selectExpr(
        "customer_id",
        "ranking AS old_ranking",
        "product_code",
        "new_ranking",
        "ucb_score",
    )


def approx_catalog_top_products(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    slots: int = 10,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Recommend each customer's top products from the full catalog, not just their own list.

    Returns one row per slot for each customer with features. Most pairs are pruned before scoring,
    but the products and scores match an exhaustive search.
    """
    shop = Shop(spark, data_dir, store_dir)
    return top_products(shop.customers, shop.models, slots, alpha).select(*SLOT_COLUMNS)
