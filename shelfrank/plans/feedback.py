"""Jobs that match cart events to the lists and report on the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import click_metrics
from shelfrank.operators.cascade import explode_examinations, aggregate_pair_feedback
from shelfrank.operators.clicks import (
    PAIR,
    as_clicks,
    count_clicks,
    with_click_position,
    number_clicks,
)
from shelfrank.operators.history import locate_clicks_as_shown
from shelfrank.operators.lists import to_shown_lists
from shelfrank.operators.skew import KeySalter
from shelfrank.sources.shop import Shop
from shelfrank.sources.tables import LIST_UPDATES, with_row_id


def click_sequences(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign deterministic sequence numbers to each customer's cart events.

    Returns one row per input row. Duplicates get consecutive numbers, and all events with a null
    user form one sequence.
    """
    events = with_row_id(Shop(spark, data_dir, store_dir).events)
    return number_clicks(events).select(
        "event_id", *PAIR, F.col("click_sequence").cast("int")
    )


def click_positions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the first position of each cart event's product in the customer's list, or -1.

    Returns one row per input row, so events that training would drop can be inspected.
    """
    shop = Shop(spark, data_dir, store_dir)
    clicks_with_position = with_click_position(with_row_id(shop.events), shop.lists)
    return clicks_with_position.select("event_id", *PAIR, "click_position")


def click_positions_as_shown(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each cart event's position in the customer's list as of the event time.

    Uses the latest update issued by then, falling back to the stored list, so a late event is not
    matched to a newer list. Returns one row per distinct event, with -1 if unmatched.
    """
    shop = Shop(spark, data_dir, store_dir)
    events = with_row_id(shop.events)
    updates = with_row_id(shop.read(LIST_UPDATES))
    return locate_clicks_as_shown(events, shop.lists, updates)


def cascade_rewards(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode each cart event into its examined entries, with reward 1 for the clicked product.

    Returns one labelled training example per examination. Training itself uses aggregated counts
    and does not need this table.
    """
    shop = Shop(spark, data_dir, store_dir)
    clicks = number_clicks(with_row_id(shop.events))
    salter = KeySalter(as_clicks(shop.events), "customer_id")
    return explode_examinations(clicks, to_shown_lists(shop.lists), salter).selectExpr(
        "customer_id",
        "int(click_sequence) AS click_sequence",
        "clicked_product",
        "click_position",
        "ranking",
        "product_code",
        "reward",
    )


def pair_exposure_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count examinations and clicks per customer-product pair.

    Returns one row per examined pair. The counts are sufficient statistics for training and are
    additive across batches.
    """
    shop = Shop(spark, data_dir, store_dir)
    pairs = aggregate_pair_feedback(shop.lists, count_clicks(shop.events))
    return pairs.filter("product_code IS NOT NULL").select(
        *PAIR, "examinations", "rewards"
    )


def reward_histogram(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the positive and negative training examples in the cart events.

    Returns one row per observed reward value. A shift in the class balance is an early sign of
    broken tracking.
    """
    shop = Shop(spark, data_dir, store_dir)
    return click_metrics.reward_counts(shop.lists, count_clicks(shop.events))


def click_match_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report per day how many cart events are usable for training, and why the rest are dropped.

    A dropped event is counted under the first reason that applies: a null key, a user without a
    list, or a product missing from the list.
    """
    shop = Shop(spark, data_dir, store_dir)
    return click_metrics.daily_match_rate(shop.lists, shop.events)


def position_click_curve(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure position bias: how often each list position is examined and clicked.

    Returns one row per examined position. ``ctr`` is a percentage and ``reach`` is the share of
    matched events in which the position was examined.
    """
    shop = Shop(spark, data_dir, store_dir)
    return click_metrics.position_curve(shop.lists, count_clicks(shop.events))


def product_click_rates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each product's click-through rate, mean click position and unmatched event count.

    Returns one row per product that was examined or added to a cart. A high ``unmatched_events``
    count means customers have to find the product outside their lists.
    """
    shop = Shop(spark, data_dir, store_dir)
    return click_metrics.product_rates(shop.lists, count_clicks(shop.events))
