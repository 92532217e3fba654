"""Jobs that estimate audience sizes and score distributions from fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import sketches
from shelfrank.operators.cascade import get_examined_entries
from shelfrank.operators.clicks import count_clicks
from shelfrank.operators.ranking import score_entries
from shelfrank.operators.scoring import DEFAULT_ALPHA
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import new_run_id

REACH_SKETCHES = "product_reach_sketches"


def approx_product_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct customers who examined each product.

    New sketches are merged into the stored ones, so reach is cumulative across runs and
    reprocessing the same events is idempotent.
    """
    shop = Shop(spark, data_dir, store_dir)
    reach = sketches.build_reach_sketches(
        get_examined_entries(shop.lists, count_clicks(shop.events))
    )
    if shop.store.holds(REACH_SKETCHES):
        reach = sketches.merge_sketches(reach, shop.store.read(REACH_SKETCHES))
    shop.store.publish(f"{new_run_id()}/reach", replace={REACH_SKETCHES: reach})
    return sketches.estimate_reach(shop.store.read(REACH_SKETCHES))


def approx_daily_audience(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of users, products and user-product pairs, per day and overall.

    Only sketches are shuffled, never raw IDs. Their error is about 1%; event counts are exact.
    """
    return sketches.estimate_daily_audience(Shop(spark, data_dir, store_dir).events)


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    percents: Sequence[int] = (1, 10, 50, 90, 99),
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Estimate quantiles of expected reward, uncertainty and score over all list entries.

    If the uncertainty is much larger than the expected reward, alpha is too high. Returns one row
    per measure and percentile.
    """
    shop = Shop(spark, data_dir, store_dir)
    scored = score_entries(shop.lists, shop.customers, shop.models, alpha)
    return sketches.estimate_quantiles(
        scored, ("raw_score", "uncertainty", "ucb_score"), percents
    )
