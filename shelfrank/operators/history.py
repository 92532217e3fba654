"""Point-in-time joins of cart events to the list version in effect at event time.

A list version is keyed by customer and update ID, which is null for the stored list. This composite
key replaces ``customer_id``, so other operators treat each version as a separate list and the
versions of a high-volume customer are spread across partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.operators.cascade import get_examined_segments, explode_segments
from shelfrank.operators.clicks import as_clicks, count_clicks, with_click_position
from shelfrank.operators.learning import aggregate_product_feedback
from shelfrank.operators.scoring import with_customer_terms
from shelfrank.operators.skew import running_max


def locate_clicks_as_shown(
    events: DataFrame, lists: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each distinct event's effective ``update_id`` and its click position in that list."""
    located = with_click_position(
        _clicks_by_version(events, updates), _build_list_versions(lists, updates)
    )
    return located.select("event_id", "customer_id.update_id", "click_position")


def feedback_as_shown(
    events: DataFrame,
    lists: DataFrame,
    updates: DataFrame,
    customers: DataFrame,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Like ``list_feedback``, but match each distinct event to the list version shown at the time."""
    clicks = count_clicks(_clicks_by_version(events, updates))
    segments = get_examined_segments(_build_list_versions(lists, updates), clicks)
    customer_segments = segments.withColumn("customer_id", F.col("customer_id.owner"))
    examined = explode_segments(
        with_customer_terms(customer_segments, customers, features, hot=True)
    )
    return aggregate_product_feedback(
        examined, features, also_sum=("matches", "position_sum")
    )


def _build_list_versions(lists: DataFrame, updates: DataFrame) -> DataFrame:
    updated_lists = (
        updates.filter("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id", "update_id", "new_product_rankings AS product_rankings"
        )
        .dropDuplicates(["update_id"])
    )
    return updated_lists.unionByName(lists, allowMissingColumns=True).selectExpr(
        "struct(customer_id AS owner, update_id) AS customer_id", "product_rankings"
    )


def _clicks_by_version(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicate events and replace ``customer_id`` with the key of the effective list version.

    This as-of join unions events and updates into one timeline per customer and finds the effective
    update with a running maximum, so an event is never paired with more than one update.
    """
    update_events = updates.filter("customer_id IS NOT NULL").selectExpr(
        "*", "issued_ts AS moment", "struct(issued_ts, update_id) AS issue"
    )
    clicks = as_clicks(events).selectExpr(
        "*", "coalesce(event_ts, received_ts) AS moment"
    )
    timeline = running_max(
        clicks.unionByName(update_events, allowMissingColumns=True),
        "customer_id",
        ["moment", "isnull(issue)"],
        F.col("issue"),
        "in_force",
    )
    version_key_sql = "struct(customer_id AS owner, in_force.update_id) AS customer_id"
    versioned_clicks = timeline.filter("issue IS NULL").selectExpr(
        "event_id", version_key_sql, "product_code"
    )
    return versioned_clicks.distinct()
