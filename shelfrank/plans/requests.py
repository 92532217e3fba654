"""Jobs for search, feed and ad requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import requests
from shelfrank.operators.evaluation import FIRST_TEST_DAY, split_at
from shelfrank.operators.learning import learn
from shelfrank.operators.models import flatten_by_dimension
from shelfrank.operators.scoring import DEFAULT_ALPHA, compute_product_weights
from shelfrank.sources.files import materialize
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import new_run_id
from shelfrank.sources.tables import MODELS


def search_rerank(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Re-rank the results of each search for the requesting customer.

    Uncertain products get an exploration bonus so that they can collect feedback. Returns one row
    per request and distinct candidate, with its old and new position.
    """
    shop = Shop(spark, data_dir, store_dir)
    searches = requests.distinct_requests(
        shop.requests.filter("surface = 'search'"), shop.customers
    )
    ranked = requests.rerank_requests(
        searches, compute_product_weights(shop.models), alpha
    )
    return ranked.select(
        "request_id", "new_ranking", "product_code", "old_ranking", "ucb_score"
    )


def ad_slot_selection(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Fill the slots of each ad or feed request with its top-scoring candidates.

    Returns one row per request and filled slot. Requests without slots or candidates are omitted.
    """
    shop = Shop(spark, data_dir, store_dir)
    slot_requests = shop.requests.filter("surface IN ('ad', 'feed') AND slot_count > 0")
    deduplicated = requests.distinct_requests(slot_requests, shop.customers)
    scored = requests.score_requests(
        deduplicated, compute_product_weights(shop.models), alpha
    )
    return requests.fill_slots(scored).select(
        "request_id", "slot", "product_code", "ucb_score"
    )


def learn_from_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Train on the ranking displayed in each logged request and publish the model table.

    Returns the models of the examined products, flattened by dimension.
    """
    shop = Shop(spark, data_dir, store_dir)
    clicked = shop.requests.filter("clicked_item IS NOT NULL")
    feedback = requests.request_feedback(
        requests.distinct_requests(clicked, shop.customers)
    )
    feedback = materialize(feedback, "feedback")
    models = learn(shop.models, feedback).select(*MODELS.columns)
    shop.store.publish(
        f"{run_id or new_run_id()}/learn-requests", replace={MODELS.name: models}
    )
    return flatten_by_dimension(shop.models.join(feedback, MODELS.key, "left_semi"))


def engagement_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train on earlier requests, then predict engagement and its uncertainty for later ones.

    Returns one row per distinct candidate of each request on or after ``first_test_day``. Clicks
    from the test period are never used, and nothing is persisted.
    """
    shop = Shop(spark, data_dir, store_dir)
    splits = split_at(shop.requests, "request_ts", first_test_day)
    train, test = (
        requests.distinct_requests(split, shop.customers) for split in splits
    )
    models = learn(shop.models, requests.request_feedback(train))
    return requests.score_requests(test, compute_product_weights(models)).selectExpr(
        "request_id", "product_code", "raw_score AS engagement", "uncertainty"
    )


def impression_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the click-through rate over all impressions, per day and surface.

    Unlike cart events, the request log includes requests with no click. Each is classified as
    unfilled, abandoned, a candidate click or a non-candidate (stray) click. Every non-null
    candidate counts as an impression.
    """
    return requests.impression_totals(Shop(spark, data_dir, store_dir).requests)
