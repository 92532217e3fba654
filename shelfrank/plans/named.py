"""Job that runs a round on named catalog tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import algebra
from shelfrank.functions.context import SHOP_FEATURES
from shelfrank.operators import rank_metrics
from shelfrank.operators.clicks import count_clicks
from shelfrank.operators.learning import learn, list_feedback
from shelfrank.operators.lists import (
    RANKABLE,
    reuse_customer_partitioning,
    filter_active_customers,
)
from shelfrank.operators.merge import merge
from shelfrank.operators.models import (
    DECIMAL_SCALE,
    is_complete_sql,
    cast_models_to_double,
)
from shelfrank.operators.ranking import rerank
from shelfrank.operators.scoring import DEFAULT_ALPHA, validate_alpha
from shelfrank.operators.skew import fits_broadcast
from shelfrank.plans.rounds import NEW_RUN_ID_HINT
from shelfrank.sources.catalog import ExternalTables
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import new_run_id
from shelfrank.sources.tables import CUSTOMERS, EVENTS, LISTS, MODELS

METRICS = "round_metrics"
PENDING_LISTS = "pending_ranking_updates"
PENDING_MODELS = "pending_weight_updates"

# Copies of inputs use different names in the store so that they do not shadow later inputs.
_CATALOG_TO_STORE_NAMES = {
    LISTS.name: LISTS.name,
    MODELS.name: MODELS.name,
    EVENTS.name: f"named_{EVENTS.name}",
    CUSTOMERS.name: f"named_{CUSTOMERS.name}",
    METRICS: f"named_{METRICS}",
}


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    namespace: str | None = None,
    run_id: str | None = None,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Run a round on catalog tables and publish the lists, models and metrics to the catalog.

    The four input tables and ``round_metrics`` are registered in ``namespace``, which defaults to a
    name derived from the store URI. Cart events need only user_id and item_id. The rows to merge
    are staged in the temporary views ``pending_ranking_updates`` and ``pending_weight_updates``.
    A failed phase leaves the catalog tables unchanged, and rerunning with the same ``run_id``
    resumes the round. Returns every entry of the final lists with the trace of A and the sum of b
    for its product.
    """
    validate_alpha(alpha)
    shop, run_id = (
        Shop(spark, data_dir, store_dir, bare_events=True),
        run_id or new_run_id(),
    )
    store = shop.store
    options = {"alpha": alpha, "cart_events": shop.events.count()}
    store.require_options(f"{run_id}/copy", options, NEW_RUN_ID_HINT)
    digest = hashlib.sha256(store.folder.uri.encode()).hexdigest()
    catalog_tables = ExternalTables(
        store, namespace or f"shelfrank_{digest[:12]}", _CATALOG_TO_STORE_NAMES
    )

    def publish(phase: str, tables: dict[str, DataFrame]) -> None:
        store_tables = {
            _CATALOG_TO_STORE_NAMES[name]: df for name, df in tables.items()
        }
        store.publish(f"{run_id}/{phase}", replace=store_tables, options=options)
        catalog_tables.update(*tables)

    def merge_pending(
        phase: str, name: str, view: str, updates: DataFrame, predicate: str
    ) -> None:
        if not store.finished(f"{run_id}/{phase}"):
            updates.createOrReplaceTempView(view)
            target = catalog_tables[name].filter(predicate)
            passthrough = catalog_tables[name].filter(f"NOT ({predicate})")
            merged = merge(target, spark.table(view), updates.columns[0], insert=False)
            publish(
                phase, {name: merged.select(target.columns).unionByName(passthrough)}
            )

    inputs = shop.lists, cast_models_to_double(shop.models), shop.events, shop.customers
    publish("copy", dict(zip(_CATALOG_TO_STORE_NAMES, inputs, strict=False)))
    clicks = count_clicks(catalog_tables[EVENTS.name])
    customers = catalog_tables[CUSTOMERS.name]

    active_lists = filter_active_customers(
        catalog_tables[LISTS.name].filter(RANKABLE), clicks
    )
    new_lists = rerank(active_lists, customers, catalog_tables[MODELS.name], alpha)
    merge_pending(
        "rerank",
        LISTS.name,
        PENDING_LISTS,
        LISTS.conform(new_lists),
        predicate=RANKABLE,
    )

    feedback = list_feedback(
        filter_active_customers(catalog_tables[LISTS.name], clicks), clicks, customers
    )
    examined_models = learn(catalog_tables[MODELS.name], feedback).filter(
        "examinations > 0"
    )
    new_models = examined_models.select(MODELS.key, "a_i", "b_i")
    with reuse_customer_partitioning(spark):
        merge_pending(
            "learn", MODELS.name, PENDING_MODELS, new_models, predicate="true"
        )

    step = f"{run_id}/rerank"
    rank_changes = rank_metrics.moves(
        shop.reopened(before=step).lists, store.written_by(step, LISTS.name)
    )
    summary = rank_metrics.aggregate_round_metrics(
        rank_metrics.compute_round_outcome(rank_changes, clicks)
    )
    metrics = summary.select(
        F.lit(run_id).alias("round_id"), F.lit(float(alpha)).alias("alpha"), "*"
    )
    if store.holds(_CATALOG_TO_STORE_NAMES[METRICS]):
        metrics = store.read(_CATALOG_TO_STORE_NAMES[METRICS]).union(metrics)
    with reuse_customer_partitioning(spark):
        publish("metrics", {METRICS: metrics})
    totals_size_proxy = catalog_tables[MODELS.name].selectExpr(
        MODELS.key, "0D AS a_trace", "0D AS b_sum"
    )
    can_broadcast = fits_broadcast(totals_size_proxy, MODELS.key)
    return spark.sql(
        _entries_with_model_totals_sql(
            catalog_tables.namespace, broadcast_totals=can_broadcast
        )
    )


def _entries_with_model_totals_sql(namespace: str, broadcast_totals: bool) -> str:
    def rounded_sum_sql(element_template: str) -> str:
        elements = (element_template.format(dim) for dim in range(SHOP_FEATURES.size))
        return algebra.total(
            algebra.round_half_even(expr, DECIMAL_SCALE) for expr in elements
        )

    hint = "/*+ BROADCAST(totals) */" if broadcast_totals else ""
    return f"""
        WITH totals AS (
            SELECT product_code,
                   if({is_complete_sql()}, {rounded_sum_sql("a_i[{0}][{0}]")}, {SHOP_FEATURES.size}D) AS a_trace,
                   if({is_complete_sql()}, {rounded_sum_sql("b_i[{0}]")}, 0D) AS b_sum
            FROM {namespace}.{MODELS.name}
        ),
        entries AS (
            SELECT customer_id, explode(product_rankings) AS (ranking, product_code)
            FROM {namespace}.{LISTS.name}
        )
        SELECT {hint} customer_id, ranking, product_code, a_trace, b_sum
        FROM entries LEFT JOIN totals USING (product_code)
    """
