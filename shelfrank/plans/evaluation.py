"""Read-only jobs that evaluate model quality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import evaluation, exploration
from shelfrank.operators.cascade import get_examined_entries
from shelfrank.operators.clicks import count_clicks
from shelfrank.operators.evaluation import FIRST_TEST_DAY
from shelfrank.operators.learning import learn, list_feedback
from shelfrank.operators.lists import filter_active_customers
from shelfrank.operators.online import compute_prediction_errors
from shelfrank.operators.ranking import score_entries
from shelfrank.operators.requests import distinct_requests
from shelfrank.operators.scoring import compute_product_weights
from shelfrank.sources.shop import Shop


def online_prediction_error(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure reward prediction error event by event, using progressive validation.

    Each examination is scored before the model trains on it, so no holdout period is needed.
    Returns one row per examined product with a model.
    """
    shop = Shop(spark, data_dir, store_dir)
    return compute_prediction_errors(
        shop.lists, shop.events, shop.customers, shop.models
    )


def holdout_ranking_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_test_day: date = FIRST_TEST_DAY,
    alphas: Sequence[float] = (0, 0.25, 1),
) -> DataFrame:
    """Train on earlier days and measure how the products clicked in the test period would rank.

    Returns one row per alpha with the mean reciprocal rank, which is 1 if they all rank first.
    """
    shop = Shop(spark, data_dir, store_dir)
    train_clicks, test_clicks = _train_test_split_clicks(shop, first_test_day)
    trained_models = learn(
        shop.models, list_feedback(shop.lists, train_clicks, shop.customers)
    )
    scored = score_entries(
        filter_active_customers(shop.lists, test_clicks), shop.customers, trained_models
    )
    return exploration.mean_reciprocal_rank(scored, test_clicks, alphas)


def holdout_calibration(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train on earlier days and compare predicted with observed reward in the test period, by bin.

    Returns one row per non-empty bin, each a tenth of the prediction range. Where the two means
    agree, the expected reward can be interpreted as a click probability.
    """
    shop = Shop(spark, data_dir, store_dir)
    train_clicks, test_clicks = _train_test_split_clicks(shop, first_test_day)
    trained_models = learn(
        shop.models, list_feedback(shop.lists, train_clicks, shop.customers)
    )
    return evaluation.compute_calibration(
        get_examined_entries(shop.lists, test_clicks), shop.customers, trained_models
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Compare the test errors of models trained on customer features, product features or both.

    Each variant is trained from scratch on the earlier days. The gap between 'product' and 'all'
    measures the gain from personalisation.
    """
    shop = Shop(spark, data_dir, store_dir)
    splits = _train_test_split_clicks(shop, first_test_day)
    train_feedback, test_feedback = (
        list_feedback(shop.lists, clicks, shop.customers) for clicks in splits
    )
    return evaluation.run_ablation(train_feedback, test_feedback, shop.models)


def replay_policy_value(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alphas: Sequence[float] = (0, 0.25, 1, 2),
) -> DataFrame:
    """Estimate the click rate of the model's top-ranked product by replaying logged requests.

    Only requests that showed the same product first contribute to the estimate; ``agreed`` counts
    them. Returns one row per alpha.
    """
    shop = Shop(spark, data_dir, store_dir)
    requests = distinct_requests(shop.requests, shop.customers)
    return exploration.replay_click_rate(
        requests, compute_product_weights(shop.models), alphas
    )


def model_drift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure how much training on the cart events would shift each product's coefficients.

    A large shift in a well-trained model indicates changed demand or bad input. Returns one row per
    examined product with a model.
    """
    shop = Shop(spark, data_dir, store_dir)
    feedback = list_feedback(shop.lists, count_clicks(shop.events), shop.customers)
    return evaluation.compute_drift(shop.models, feedback)


def _train_test_split_clicks(
    shop: Shop, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    train_events, test_events = evaluation.split_at(
        shop.events, "received_ts", first_test_day
    )
    return count_clicks(train_events), count_clicks(test_events)
