"""Streaming queries that log and aggregate cart event feedback against fixed ranked lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.context import SHOP_FEATURES
from shelfrank.operators.cascade import build_examination_contexts, get_examined_entries
from shelfrank.operators.click_metrics import AVG_CLICK_POSITION, CTR, click_totals
from shelfrank.operators.clicks import as_clicks, count_clicks
from shelfrank.operators.lists import reuse_customer_partitioning
from shelfrank.sources.files import scratch_table
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import observe_sums
from shelfrank.sources.tables import Table
from shelfrank.streaming.batches import (
    for_each_deduplicated_batch,
    for_each_batch,
    make_key_filter,
    should_use_full_table,
)
from shelfrank.streaming.feed import Query
from shelfrank.streaming.learning import listed_models

EXAMINATIONS = Table(
    "examinations",
    {
        "event_id": "bigint",
        "customer_id": "string",
        "click_position": "int",
        "ranking": "int",
        "product_code": "string",
        "reward": "int",
        **dict.fromkeys(SHOP_FEATURES.terms, "double"),
    },
)
HOURLY_STATS = Table(
    "hourly_click_stats",
    {
        "hour_start": "timestamp_ntz",
        "cart_events": "bigint",
        "matches": "bigint",
        "examinations": "bigint",
        "position_sum": "bigint",
        "ctr": "double",
        "avg_click_position": "double",
    },
)
FEEDBACK_COUNTS = Table(
    "product_feedback_counts",
    {
        "product_code": "string",
        "examinations": "bigint",
        "rewards": "bigint",
        "last_received_ts": "timestamp_ntz",
    },
)

# Maximum difference between event_ts and received_ts for the event time to be trusted.
CLOCK_TOLERANCE = "INTERVAL 1 HOUR"


def log_examinations(events_df: DataFrame, shop: Shop, query_name: str) -> Query:
    """Write every examination, with its reward and context, to an append-only table.

    Give the events a ``row_id``, such as their offset, to spread heavily duplicated events across
    tasks.
    """
    lists_df = shop.lists
    customers_df = shop.customers
    models_df = shop.models

    def process_batch(batch_df: DataFrame, step: str) -> None:
        clicks_df = as_clicks(batch_df)
        filter_by_customer = make_key_filter(clicks_df, "customer_id")
        batch_models_df = (
            models_df
            if should_use_full_table(batch_df, models_df)
            else listed_models(filter_by_customer(lists_df), models_df)
        )
        examinations_df = build_examination_contexts(
            clicks_df,
            filter_by_customer(lists_df),
            filter_by_customer(customers_df),
            batch_models_df,
        )
        with reuse_customer_partitioning(batch_df.sparkSession):
            shop.store.publish(
                step, append={EXAMINATIONS.name: EXAMINATIONS.conform(examinations_df)}
            )

    return Query(for_each_batch(events_df, shop.store, query_name, process_batch))


def maintain_hourly_stats(events_df: DataFrame, shop: Shop, query_name: str) -> Query:
    """Maintain click statistics per event-time hour, counting excluded rows as ``set_aside``.

    A watermark would drop rows based on arrival order. Instead, each row's event time is compared
    with its own received time, so the results do not depend on batch boundaries.
    """
    within_tolerance = f"abs(event_ts - received_ts) <= {CLOCK_TOLERANCE}"
    hour_expr = (
        "cast(date(event_ts) AS timestamp_ntz) + make_dt_interval(0, hour(event_ts))"
    )

    def process_batch(batch_df: DataFrame, step: str) -> None:
        hourly_events_df = batch_df.selectExpr(
            "*", f"if({within_tolerance}, {hour_expr}, NULL) AS hour_start"
        )
        lists_df = make_key_filter(as_clicks(batch_df), "customer_id")(shop.lists)
        batch_totals_df = click_totals(lists_df, hourly_events_df, "hour_start")
        existing_df = shop.store.read_or_empty(HOURLY_STATS).select(
            *batch_totals_df.columns
        )
        sum_exprs = (
            F.expr(f"sum({column}) AS {column}")
            for column in batch_totals_df.columns[1:]
        )
        totals_df, metrics = observe_sums(
            existing_df.union(batch_totals_df).groupBy("hour_start").agg(*sum_exprs),
            set_aside="if(isnull(hour_start), cart_events, 0)",
        )
        stats_df = totals_df.filter("hour_start IS NOT NULL").selectExpr(
            "*", CTR, AVG_CLICK_POSITION
        )
        shop.store.publish(step, replace={HOURLY_STATS.name: stats_df}, figures=metrics)

    return Query(for_each_batch(events_df, shop.store, query_name, process_batch))


def maintain_feedback_counts(
    events_df: DataFrame, shop: Shop, query_name: str
) -> Query:
    """Maintain examination and reward counts per product, deduplicating by ``event_id``."""

    def process_batch(batch_df: DataFrame, step: str) -> None:
        clicks_df = count_clicks(batch_df, F.expr("max(received_ts) AS received_ts"))
        lists_df = make_key_filter(as_clicks(batch_df), "customer_id")(shop.lists)
        batch_counts_df = (
            get_examined_entries(lists_df, clicks_df, seen_ts="max(received_ts)")
            .filter("product_code IS NOT NULL")
            .groupBy("product_code")
            .agg(
                F.sum("examinations").alias("seen"),
                F.sum("rewards").alias("taken"),
                F.max("seen_ts").alias("seen_ts"),
            )
        )
        with scratch_table(batch_counts_df, "feedback") as batch_counts_df:
            existing_df = make_key_filter(batch_counts_df, "product_code")(
                shop.store.read(FEEDBACK_COUNTS.name)
            )
            updates_df = batch_counts_df.join(
                existing_df, "product_code", "left"
            ).selectExpr(
                "product_code",
                "coalesce(examinations, 0) + seen AS examinations",
                "coalesce(rewards, 0) + taken AS rewards",
                "greatest(last_received_ts, seen_ts) AS last_received_ts",
            )
            shop.store.publish(step, patch={FEEDBACK_COUNTS.name: updates_df})

    writer = for_each_deduplicated_batch(
        events_df.drop("event_ts"), "event_id", shop.store, query_name, process_batch
    )
    return Query(
        writer,
        {FEEDBACK_COUNTS.name: lambda: shop.store.read_or_empty(FEEDBACK_COUNTS)},
    )
