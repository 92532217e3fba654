"""Convert cart events to clicks, which use the list table's key names, and find their positions."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.lists import repartition_by_customer, never_broadcast
from shelfrank.operators.skew import lookup, lookup_with_copies, number_rows
from shelfrank.sources.tables import get_row_id_columns

PAIR = ["customer_id", "product_code"]

# The position reported for a click on a product that is not in the list.
NOT_LISTED_POSITION = -1


def as_clicks(events: DataFrame) -> DataFrame:
    """Rename the user and item columns to match the other tables, leaving values unchanged."""
    return events.withColumnsRenamed(
        {"user_id": "customer_id", "item_id": "product_code"}
    )


def with_received_date(events: DataFrame) -> DataFrame:
    """Add ``received_date``, the date on which the collector received each event."""
    return events.selectExpr("*", "cast(received_ts AS date) AS received_date")


def iter_by_date(df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ``received_date`` in order, with its rows. Only the dates are collected."""
    for (day,) in sorted(df.select("received_date").distinct().collect()):
        yield day, df.filter(F.col("received_date") == day).drop("received_date")


def count_clicks(
    events: DataFrame, *measures: Column, per: tuple[str, ...] = ()
) -> DataFrame:
    """Count ``clicks`` by customer, product and the ``per`` columns.

    Training and most reports need only these counts. Partial aggregation before the shuffle reduces
    a hot customer to one row per distinct product, and those rows spread across all partitions.
    """
    return (
        as_clicks(events)
        .groupBy(*per, *PAIR)
        .agg(F.expr("count(*) AS clicks"), *measures)
    )


def with_matches(entries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add ``matches``, the number of clicks on each entry's product, from ``count_clicks``."""
    return entries.join(clicks, PAIR, "left").selectExpr(
        "* EXCEPT (clicks)", "coalesce(clicks, 0) AS matches"
    )


def number_clicks(events: DataFrame) -> DataFrame:
    """Add a 1-based ``click_sequence`` per customer, by device time (nulls last), then event ID."""
    order_by = ["isnull(event_ts)", "event_ts", "event_id"]
    return number_rows(as_clicks(events), "customer_id", order_by, "click_sequence")


def with_click_position(events: DataFrame, lists: DataFrame) -> DataFrame:
    """Add ``click_position``, the first list position that holds each event's product.

    Give the events a ``row_id`` unless they are distinct, so that heavily duplicated rows are
    spread across partitions.
    """
    lookup_fn = lookup_with_copies if get_row_id_columns(events) else lookup
    with_positions = lookup_fn(
        as_clicks(events), never_broadcast(_first_positions(lists)), PAIR
    )
    return with_positions.fillna(NOT_LISTED_POSITION, "click_position")


def _first_positions(lists: DataFrame) -> DataFrame:
    """Return the minimum position per customer and product by sorting each list by product.

    Grouping the entries instead would hold all of a task's entries in one hash table.
    """
    zipped = "arrays_zip(map_values(product_rankings), map_keys(product_rankings))"
    entries = f"cast({zipped} AS array<struct<product_code:string,click_position:int>>)"
    is_first = (
        "(entry, at) -> NOT entry.product_code <=> get(entries, at - 1).product_code"
    )
    return (
        repartition_by_customer(lists)
        .groupBy("customer_id")
        .agg(F.expr(f"sort_array(flatten(collect_list({entries}))) AS entries"))
        .selectExpr("customer_id", f"inline(filter(entries, {is_first}))")
    )
