"""Fixed-size sketches that approximate metrics whose exact values need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import algebra
from shelfrank.operators.clicks import with_received_date

# HyperLogLog with 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _sketch_agg_sql(*columns: str) -> str:
    """Build the SQL for an HLL sketch of distinct column combinations, skipping any with a null."""
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    # Hash first, because the sketch would skip an empty string.
    return f"hll_sketch_agg(if({not_null}, xxhash64({', '.join(columns)}), NULL), {REGISTER_BITS})"


def build_reach_sketches(examinations: DataFrame) -> DataFrame:
    """Build a ``sketch`` of the customers who examined each non-null product."""
    return (
        examinations.filter("product_code IS NOT NULL")
        .groupBy("product_code")
        .agg(F.expr(f"{_sketch_agg_sql('customer_id')} AS sketch"))
    )


def merge_sketches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the customer sketches of two tables by product."""
    combined = left.unionByName(right)
    return combined.groupBy("product_code").agg(
        F.expr("hll_union_agg(sketch) AS sketch")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct ``customers`` for each product."""
    return sketches.selectExpr(
        "product_code", "hll_sketch_estimate(sketch) AS customers"
    )


def estimate_daily_audience(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users, products and user-product pairs per day.

    An additional 'all' row covers every day by merging the daily sketches.
    """
    metrics = {
        "users": ["user_id"],
        "products": ["item_id"],
        "pairs": ["user_id", "item_id"],
    }
    return (
        with_received_date(events)
        .groupBy("received_date")
        .agg(
            F.expr("count(*) AS cart_events"),
            *(
                F.expr(f"{_sketch_agg_sql(*columns)} AS {name}")
                for name, columns in metrics.items()
            ),
        )
        .transform(_with_grand_total, list(metrics))
        .selectExpr(
            "time_span",
            "coalesce(cart_events, 0) AS cart_events",
            *(
                f"coalesce(hll_sketch_estimate({name}), 0) AS {name}"
                for name in metrics
            ),
        )
    )


def _with_grand_total(days: DataFrame, sketches: list[str]) -> DataFrame:
    grand_total = days.selectExpr(
        "'all' AS time_span",
        "sum(cart_events) AS cart_events",
        *(f"hll_union_agg({name}) AS {name}" for name in sketches),
    )
    daily = days.selectExpr(
        "string(received_date) AS time_span", "cart_events", *sketches
    )
    return daily.unionByName(grand_total)


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute one ``estimate`` per ``measure_name`` and ``percent_level`` in a single pass."""
    levels = algebra.vector(f"{percentile:d}" for percentile in percentiles)
    quantiles = [percentile / 100 for percentile in percentiles]
    agg_exprs = (
        F.percentile_approx(c, quantiles, QUANTILE_ACCURACY).alias(c) for c in columns
    )
    return (
        df.agg(*agg_exprs)
        .unpivot([], list(columns), "measure_name", "estimates")
        .selectExpr("measure_name", "posexplode(estimates) AS (index, estimate)")
        .selectExpr("measure_name", f"{levels}[index] AS percent_level", "estimate")
    )
