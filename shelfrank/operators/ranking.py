"""Score and re-rank customers' product lists."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.functions.ordering import as_ranked_list, rank_by, sort_key_struct
from shelfrank.operators.lists import (
    repartition_by_customer,
    list_entries,
    listed_products,
    lookup_listed,
    sample_listed_products,
)
from shelfrank.operators.scoring import (
    DEFAULT_ALPHA,
    apply_weights,
    compute_product_weights,
    with_customer_terms,
    with_product_terms,
)
from shelfrank.operators.skew import PartialBroadcastTable


def build_entry_contexts(
    lists: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Return every list entry with its full context vector x."""
    entries = list_entries(
        with_customer_terms(repartition_by_customer(lists), customers, features)
    )
    return with_product_terms(
        entries, products, features, sample=sample_listed_products(lists)
    )


def score_entries(
    lists: DataFrame,
    customers: DataFrame,
    models: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Score every list entry, including null, duplicate and unknown products."""
    return _score_lists(lists, list_entries, customers, models, alpha, features)


def score_candidates(
    lists: DataFrame,
    customers: DataFrame,
    models: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Score the distinct non-null products in each list."""
    return _score_lists(lists, listed_products, customers, models, alpha, features)


def _score_lists(
    lists: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    customers: DataFrame,
    models: DataFrame,
    alpha: float,
    features: Features,
) -> DataFrame:
    """Score lists as ``score`` does, but without shuffling the entries of frequent products."""
    scored = lookup_listed(
        with_customer_terms(repartition_by_customer(lists), customers, features),
        flatten,
        PartialBroadcastTable(
            compute_product_weights(models, features),
            "product_code",
            sample_listed_products(lists),
        ),
        ["raw_score", "uncertainty"],
        lambda df: apply_weights(df, alpha, features),
    )
    return scored.selectExpr("*", "raw_score + uncertainty AS ucb_score")


def with_new_ranking(scored_entries: DataFrame) -> DataFrame:
    """Add ``new_ranking``, each entry's position once its list is sorted by score."""
    rank_expr = rank_by("ucb_score", "customer_id", "ranking")
    return scored_entries.selectExpr("*", f"{rank_expr} AS new_ranking")


def select_top_candidates(scored_candidates: DataFrame, slots: int) -> DataFrame:
    """Select each customer's top ``slots`` candidates, with their rank in ``slot``."""
    rank_expr = rank_by("ucb_score", "customer_id")
    return scored_candidates.selectExpr("*", f"{rank_expr} AS slot").filter(
        f"slot <= {slots:d}"
    )


def rerank(
    lists: DataFrame,
    customers: DataFrame,
    models: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Return the non-empty lists with their products re-ranked from 1 to n by score.

    ``rank_change`` is the sum of the absolute position changes in a list.
    """
    rank_deltas = (
        "transform(ordered.ranking, (old, index) -> abs(bigint(old) - index - 1))"
    )
    return (
        repartition_by_customer(
            score_entries(lists, customers, models, alpha, features)
        )
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"sort_array(collect_list({sort_key_struct('ucb_score', 'ranking')})) AS ordered"
            )
        )
        .selectExpr(
            "customer_id",
            f"{as_ranked_list('ordered.product_code')} AS product_rankings",
            f"aggregate({rank_deltas}, 0L, (total, distance) -> total + distance) AS rank_change",
        )
    )
