"""Jobs that run and report on rounds of the feedback loop: re-rank, learn and validate."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import algebra
from shelfrank.functions.context import SHOP_FEATURES
from shelfrank.operators import rank_metrics
from shelfrank.operators.clicks import count_clicks, with_received_date
from shelfrank.operators.learning import require_update_rule, summarise_clicks
from shelfrank.operators.lists import (
    repartition_by_customer,
    reuse_customer_partitioning,
    filter_active_customers,
)
from shelfrank.operators.models import (
    flatten_by_dimension,
    reset_incomplete_models,
    round_models,
)
from shelfrank.operators.ranking import score_entries, with_new_ranking
from shelfrank.operators.scoring import DEFAULT_ALPHA, validate_alpha
from shelfrank.plans.phases import learn_phase, load_phase, rerank_phase, validate_phase
from shelfrank.sources.files import Materializer, scratch_tables
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import StoreConflictError, new_run_id
from shelfrank.sources.tables import LISTS, with_row_id

ROUND_METRICS = "round_metrics"
STAGE_COUNTS = "round_stage_counts"

PHASES = ("load", "rerank", "learn", "validate", ROUND_METRICS)

NEW_RUN_ID_HINT = "other events or options need a run id of their own"


def run_round_phases(
    shop: Shop,
    round_id: str,
    alpha: float = DEFAULT_ALPHA,
    update_rule: str = "sum",
    stop_after: str | None = None,
) -> None:
    """Run the phases of a round that are not yet committed to the run log.

    ``stop_after`` names a phase after which to pause, for example to inspect the new lists.
    """
    validate_alpha(alpha)
    require_update_rule(update_rule)
    if stop_after not in (None, *PHASES):
        raise ValueError(f"stop_after must be one of {PHASES}, not {stop_after!r}")
    event_count = shop.events.count()
    options = {"alpha": alpha, "update_rule": update_rule, "cart_events": event_count}
    shop.store.require_options(f"{round_id}/load", options, NEW_RUN_ID_HINT)

    with scratch_tables() as materializer:

        @cache
        def get_clicks() -> DataFrame:
            summary = summarise_clicks(with_row_id(shop.events), update_rule)
            return _bucket_clicks_like_lists(shop, summary, materializer)

        phase_runners = (
            lambda step: load_phase(shop, step, options),
            lambda step: rerank_phase(shop, step, get_clicks(), alpha, event_count),
            lambda step: learn_phase(shop, step, get_clicks(), update_rule),
            lambda step: validate_phase(shop, step),
            lambda step: _record_metrics(shop, round_id, get_clicks(), alpha),
        )
        for phase, run_phase in zip(PHASES, phase_runners, strict=True):
            if not shop.store.finished(f"{round_id}/{phase}"):
                run_phase(f"{round_id}/{phase}")
            if phase == stop_after:
                return


def run_round(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
    alpha: float = DEFAULT_ALPHA,
    update_rule: str = "sum",
    stop_after: str | None = None,
    bare_events: bool = False,
) -> DataFrame:
    """Re-rank and publish the lists, train on their cart events, publish the models and validate.

    This is the job to schedule. Each phase is committed atomically, with its row counts in the run
    log, and the ``round_report`` metrics are recorded last. Rerunning with the same store and
    ``run_id`` is idempotent: it runs only pending phases and rejects different events or options.
    ``stop_after`` pauses the job after 'load', 'rerank', 'learn' or 'validate'. With
    ``bare_events``, the sum rule accepts a cart table with only user_id and item_id. Returns the
    stored models, rounded and flattened by dimension.
    """
    if bare_events and update_rule != "sum":
        raise ValueError(
            "only the sum rule can do without the ids and times of the events"
        )
    shop = Shop(spark, data_dir, store_dir, bare_events)
    run_round_phases(shop, run_id or new_run_id(), alpha, update_rule, stop_after)
    return flatten_by_dimension(round_models(reset_incomplete_models(shop.models)))


def round_resume(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Simulate recovery: stop a round between its two merges, restart it, then resubmit it.

    Each attempt reopens the store and recovers its state from the run log alone. Returns the trace
    of A and the sum of b for every stored model, which grow if an event is applied twice.
    """
    run_id = run_id or new_run_id()
    stopped = Shop(spark, data_dir, store_dir)
    run_round_phases(stopped, run_id, stop_after="rerank")
    restarted = stopped.reopened()
    run_round_phases(restarted, run_id)
    resubmitted = restarted.reopened()
    run_round_phases(resubmitted, run_id)
    dims = range(SHOP_FEATURES.size)
    return round_models(reset_incomplete_models(resubmitted.models)).selectExpr(
        "product_code",
        f"{algebra.total(f'a_i[{i}][{i}]' for i in dims)} AS a_trace",
        f"{algebra.total(f'b_i[{i}]' for i in dims)} AS b_sum",
    )


def round_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
    alpha: float | None = None,
) -> DataFrame:
    """Record the rewards, click-through rate and ranking improvement of a round.

    If round ``run_id`` has already run, this reports on the lists it stored. Otherwise it
    forecasts a round on the current tables, using ``alpha`` (default 1). The single result row is
    appended to the metrics table once per round.
    """
    shop = Shop(spark, data_dir, store_dir)
    run_id = run_id or new_run_id()
    return _record_metrics(shop, run_id, count_clicks(shop.events), alpha)


def round_stage_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
    alpha: float | None = None,
) -> DataFrame:
    """Record the row count at each stage of a round, to show where rows are dropped.

    Like ``round_report``, it can run before or after round ``run_id``. The single result row is
    appended to the stage counts table once per round.
    """
    shop = Shop(spark, data_dir, store_dir)
    run_id = run_id or new_run_id()
    snapshot = shop.reopened(before=f"{run_id}/rerank")
    clicks = count_clicks(shop.events)
    changes, alpha = _get_position_changes(shop, run_id, clicks, alpha)
    counts = rank_metrics.count_rows_by_stage(
        changes, clicks, snapshot.customers, snapshot.models
    )
    return _append_if_absent(shop, STAGE_COUNTS, run_id, alpha, counts)


def validate_rankings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Record and return the customer count and mean list length of the list table.

    Re-ranking preserves both, so a change indicates dropped or duplicated lists. Null maps are
    excluded from the mean; empty maps count as 0.
    """
    shop = Shop(spark, data_dir, store_dir)
    step = f"{run_id or new_run_id()}/validate"
    validate_phase(shop, step)
    log_entry = shop.store.run_log().filter(F.col("step") == step)
    return log_entry.selectExpr(
        "bigint(figures.total_customers) AS total_customers",
        "figures.avg_products_per_customer AS avg_products_per_customer",
    )


def backfill_daily_rounds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
    until: date | None = None,
) -> DataFrame:
    """Replay the cart events as one round per received date, and return the learning curve.

    Days already committed to the store are skipped, so an interrupted backfill can resume.
    ``until`` is the last day to process; use it to exclude an incomplete day. If the events for a
    date behind the backfill's progress have changed, the job fails instead of ignoring them.
    """
    shop = Shop(spark, data_dir, store_dir)
    daily = count_clicks(with_received_date(shop.events), per=("received_date",))
    hint = "backfill a new store, and use `until` to leave out a day that is not over"
    last_step = max(shop.store.steps("backfill/"), default="")
    with scratch_tables() as materializer:
        daily = materializer(daily, "daily-clicks", partition_by="received_date")
        shop = shop.for_many_rounds(materializer)
        for day, event_count in sorted(
            daily.groupBy("received_date").sum("clicks").collect()
        ):
            if until and day > until:
                break
            step = f"backfill/{day}/rerank"
            shop.store.require_options(step, {"cart_events": event_count}, hint)
            if step < last_step and not shop.store.finished(step):
                raise StoreConflictError(
                    f"later days than {day} have been played; {hint}"
                )
            clicks = daily.filter(F.col("received_date") == day).drop("received_date")
            rerank_phase(shop, step, clicks, alpha, event_count)
            learn_phase(shop, f"backfill/{day}/learn", clicks)
    learn_steps = shop.store.run_log().filter("step LIKE 'backfill/%/learn'")
    return learn_steps.selectExpr(
        "date(split_part(step, '/', 2)) AS received_date",
        "bigint(figures.examinations) AS examinations",
        "figures.avg_click_position AS avg_click_position",
    )


def repeated_rounds_stability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rounds: int = 5,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Repeat the round on the same cart events and report whether the rankings converge.

    Retraining on the same events is an experiment, so it runs in a scratch store.
    """
    shop = Shop(spark, data_dir, store_dir).sandbox()
    with scratch_tables() as materializer:
        shop = shop.for_many_rounds(materializer)
        clicks = _bucket_clicks_like_lists(
            shop, count_clicks(shop.events), materializer
        )
        for round_no in range(1, rounds + 1):
            rerank_phase(shop, f"{round_no}/rerank", clicks, alpha)
            learn_phase(shop, f"{round_no}/learn", clicks)
    return (
        shop.store.run_log()
        .groupBy(F.expr("int(split_part(step, '/', 1)) AS round_no"))
        .agg(
            F.expr("bigint(max(figures.changed_lists)) AS changed_lists"),
            F.expr("bigint(max(figures.examinations)) AS examinations"),
        )
    )


def _bucket_clicks_like_lists(
    shop: Shop, clicks: DataFrame, materializer: Materializer
) -> DataFrame:
    """Materialize aggregated clicks bucketed like the lists, so that no phase shuffles them."""
    if shop.buckets:
        # Clicks with a null customer_id match no list, and would all hash to one bucket.
        clicks = repartition_by_customer(clicks.filter("customer_id IS NOT NULL"))
    return materializer(clicks, "clicks", buckets=shop.buckets)


def _get_position_changes(
    shop: Shop, round_id: str, clicks: DataFrame, alpha: float | None
) -> tuple[DataFrame, float]:
    """Return a round's old and new positions (forecast if it has not run) and the alpha used."""
    step = f"{round_id}/rerank"
    if not shop.store.finished(step):
        alpha = DEFAULT_ALPHA if alpha is None else alpha
        scored = score_entries(
            filter_active_customers(shop.lists, clicks),
            shop.customers,
            shop.models,
            alpha,
        )
        return with_new_ranking(scored), alpha
    alpha = shop.store.options(step)["alpha"] if alpha is None else alpha
    options = {"alpha": alpha, "cart_events": shop.events.count()}
    shop.store.require_options(
        step, options, "report on a round with its own events and alpha"
    )
    old_lists = filter_active_customers(shop.reopened(before=step).lists, clicks)
    return rank_metrics.moves(old_lists, shop.store.written_by(step, LISTS.name)), alpha


def _record_metrics(
    shop: Shop, round_id: str, clicks: DataFrame, alpha: float | None
) -> DataFrame:
    changes, alpha = _get_position_changes(shop, round_id, clicks, alpha)
    metrics = rank_metrics.aggregate_round_metrics(
        rank_metrics.compute_round_outcome(changes, clicks)
    )
    with reuse_customer_partitioning(shop.spark):
        return _append_if_absent(shop, ROUND_METRICS, round_id, alpha, metrics)


def _append_if_absent(
    shop: Shop, table: str, round_id: str, alpha: float, row: DataFrame
) -> DataFrame:
    """Append a round's row to ``table`` unless it already exists, and read it back.

    Forecasts use a separate step, so they are never mistaken for the round's actual results.
    """
    has_run = shop.store.finished(f"{round_id}/rerank")
    step = (
        f"{round_id}/{table}"
        if has_run
        else f"{round_id}/{table}/forecast-{float(alpha)}"
    )
    metadata = {
        "round_id": F.lit(round_id),
        "alpha": F.lit(float(alpha)),
        "played": F.lit(has_run),
    }
    shop.store.publish(step, append={table: row.withColumns(metadata)})
    return shop.store.written_by(step, table).drop(*metadata)
