"""Pipeline phases that update a shop's tables, shared by rounds, backfills and streams.

Each phase is one atomic, idempotent store step and is skipped if already committed.
Its metrics are observed on the rows being written, which avoids a second pass. They are collected
after the last shuffle, where Spark counts a retried task only once.

A large shop's lists and models are bucketed by key, matching their partitioning at the end of a
phase. Later phases can then read them without another shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame

from shelfrank.functions.ordering import sort_by_position
from shelfrank.operators.learning import apply_feedback, list_feedback
from shelfrank.operators.lists import (
    RANKABLE,
    repartition_by_customer,
    reuse_customer_partitioning,
    listed_products,
    filter_active_customers,
)
from shelfrank.operators.merge import merge
from shelfrank.operators.quality import summarize_lists
from shelfrank.operators.ranking import rerank
from shelfrank.operators.scoring import DEFAULT_ALPHA
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import Options, observe_sums
from shelfrank.sources.tables import CUSTOMERS, LISTS, MODELS

# Above this ratio, it is cheaper to filter models to the listed products before matrix inversion.
MODELS_PER_ACTIVE_LIST = 20


def load_phase(shop: Shop, step: str, options: Options) -> None:
    """Validate the schemas of the four input tables before any write and record row counts."""
    tables = (LISTS, shop.event_table, CUSTOMERS, MODELS)
    tagged = (
        shop.read(table).selectExpr(f"{n} AS table_no")
        for n, table in enumerate(tables)
    )
    row_counts = reduce(DataFrame.union, tagged).selectExpr(
        *(
            f"count_if(table_no = {n}) AS {table.name}_rows"
            for n, table in enumerate(tables)
        )
    )
    shop.store.publish(
        step, options=options, figures=lambda: row_counts.first().asDict()
    )


def rerank_phase(
    shop: Shop,
    step: str,
    clicks: DataFrame | None,
    alpha: float = DEFAULT_ALPHA,
    cart_events: int | None = None,
) -> None:
    """Re-rank the lists of the customers in ``clicks`` (all if None) and store the list table.

    ``cart_events``, the number of source events for the clicks, is recorded along with ``alpha``.
    """
    if shop.store.finished(step):
        return
    lists = shop.lists.filter(RANKABLE)
    models = shop.models
    lists_to_rerank = (
        lists if clicks is None else filter_active_customers(lists, clicks)
    )
    if (
        cart_events is not None
        and cart_events * MODELS_PER_ACTIVE_LIST < models.count()
    ):
        product_keys = listed_products(lists_to_rerank).select(MODELS.key).distinct()
        models = models.join(product_keys, MODELS.key, "left_semi")
    new_lists = rerank(lists_to_rerank, shop.customers, models, alpha)
    updates = new_lists.withColumnRenamed("product_rankings", "new")
    unrankable = shop.lists.filter(f"NOT ({RANKABLE})")
    old_and_new = (
        merge(lists, updates, LISTS.key, insert=False)
        .unionByName(
            repartition_by_customer(unrankable) if shop.buckets else unrankable,
            allowMissingColumns=True,
        )
        .withColumnRenamed("product_rankings", "old")
    )
    is_reranked = "outcome = 'replaced'"
    is_reordered = f"map_values(product_rankings) != {sort_by_position('old')}.value"
    merged, get_sums = observe_sums(
        old_and_new.selectExpr("*", "coalesce(new, old) AS product_rankings"),
        stored_lists="1",
        reranked_customers=f"int({is_reranked})",
        scored_entries=f"if({is_reranked}, size(product_rankings), 0)",
        changed_lists=f"int({is_reranked} AND {is_reordered})",
        rank_change="rank_change",
    )

    def collect_metrics() -> dict[str, float | None]:
        totals = get_sums()
        mean_change = _safe_divide(totals.pop("rank_change"), totals["scored_entries"])
        return totals | {"avg_rank_change": mean_change}

    shop.store.publish(
        step,
        replace={LISTS.name: LISTS.conform(merged)},
        buckets=shop.buckets,
        options={"alpha": alpha, "cart_events": cart_events},
        figures=collect_metrics,
    )


def learn_phase(
    shop: Shop, step: str, clicks: DataFrame, update_rule: str = "sum"
) -> None:
    """Train on aggregated clicks against the currently stored lists and store the model table."""
    if shop.store.finished(step):
        return
    active_lists = filter_active_customers(shop.lists, clicks)
    with reuse_customer_partitioning(shop.spark):
        feedback = list_feedback(active_lists, clicks, shop.customers, update_rule)
        merge_feedback_into_models(shop, step, feedback, shop.buckets)


def merge_feedback_into_models(
    shop: Shop, step: str, feedback: DataFrame, buckets: int | None = None
) -> None:
    """Merge ``list_feedback`` output into the model table; unknown products only affect metrics."""
    models = shop.models
    trained_models, get_sums = observe_sums(
        apply_feedback(models, feedback),
        model_rows="int(known)",
        products_updated="int(known AND examinations > 0)",
        matches="matches",
        position_sum="position_sum",
        examinations="examinations",
        examinations_reward_0="examinations - rewards",
        examinations_reward_1="rewards",
    )

    def collect_metrics() -> dict[str, float | None]:
        totals = get_sums()
        mean_position = _safe_divide(totals.pop("position_sum"), totals["matches"])
        ctr = _safe_divide(100 * totals["matches"], totals["examinations"])
        return totals | {"ctr": ctr, "avg_click_position": mean_position}

    known_models = trained_models.filter("known").select(*models.columns)
    shop.store.publish(
        step,
        replace={MODELS.name: known_models},
        buckets=buckets,
        figures=collect_metrics,
    )


def validate_phase(shop: Shop, step: str) -> None:
    """Record the number of customers and the mean list length of the stored list table."""
    shop.store.publish(
        step, figures=lambda: summarize_lists(shop.lists).first().asDict()
    )


def _safe_divide(total: int, count: int) -> float | None:
    return total / count if count else None
