"""Jobs that train product models on cart events."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions import algebra
from shelfrank.functions.context import SHOP_FEATURES
from shelfrank.operators.history import feedback_as_shown
from shelfrank.operators.learning import (
    learn,
    learn_and_upsert,
    list_feedback,
    fit_pooled_model,
    summarise_clicks,
)
from shelfrank.operators.models import (
    flatten_by_dimension,
    reset_incomplete_models,
    round_models,
    seed,
    solve_models,
    with_fits_decimal_flag,
    with_default_model,
)
from shelfrank.plans.phases import merge_feedback_into_models
from shelfrank.sources.files import materialize, scratch_table
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import new_run_id
from shelfrank.sources.tables import LIST_UPDATES, MODELS, with_row_id

EXAMINED_PRODUCTS = "examined_products"
EXPORTED_MODELS = "exported_product_matrices"
QUARANTINED_MODELS = "quarantined_product_matrices"
RETRAINED_MODELS = "retrained_product_matrices"
POOLED_MODEL = "pooled_model"


def learn_and_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
    update_rule: str = "sum",
) -> DataFrame:
    """Update the product models with the cart events' examinations and store the model table.

    Returns the stored models, rounded and flattened by dimension, with their examination counts.
    """
    shop = Shop(spark, data_dir, store_dir)
    return _publish_and_report_models(
        shop, run_id, _compute_feedback(shop, update_rule)
    )


def learn_as_shown(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Train on each distinct cart event, using the list version as of the event time.

    If other systems replace lists during the day, the stored list would penalise products that the
    customer never saw. Stores and returns the models as ``learn_and_store`` does.
    """
    shop = Shop(spark, data_dir, store_dir)
    events = with_row_id(shop.events)
    updates = with_row_id(shop.read(LIST_UPDATES))
    feedback = feedback_as_shown(events, shop.lists, updates, shop.customers)
    return _publish_and_report_models(shop, run_id, feedback)


def learn_last_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Update and store each model using only its last examination in the batch.

    Each examined product gets one update per batch, regardless of popularity. Returns the stored
    models, rounded and flattened by dimension.
    """
    trained_models = learn_and_store(
        spark, data_dir, store_dir, run_id=run_id, update_rule="last"
    )
    return trained_models.drop("examinations")


def learn_with_new_products(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Train on cart events and upsert the models of all examined products.

    A regular round drops feedback for products without a model. Returns the examined products'
    models, flattened by dimension.
    """
    shop = Shop(spark, data_dir, store_dir)
    models = shop.models
    step = f"{run_id or new_run_id()}/learn-new-products"
    with scratch_table(_compute_feedback(shop), "feedback") as feedback:
        upserted = learn_and_upsert(models, feedback, shop.catalog)
        shop.store.publish(
            step,
            replace={
                MODELS.name: upserted.select(*models.columns),
                EXAMINED_PRODUCTS: upserted.filter("examinations > 0").select(
                    MODELS.key, "inserted"
                ),
            },
        )
    examined_products = shop.store.written_by(step, EXAMINED_PRODUCTS)
    return flatten_by_dimension(
        shop.models.join(examined_products, MODELS.key), "inserted"
    )


def export_models_decimal(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train on cart events and export the models as decimal(10,6), for fixed-point consumers.

    A model with an element of 10,000 or more is quarantined at full precision instead of failing
    the job. Returns one row per product, with null arrays where ``fits`` is false.
    """
    shop = Shop(spark, data_dir, store_dir)
    trained_models = reset_incomplete_models(
        learn(shop.models, _compute_feedback(shop))
    ).select(*MODELS.columns)
    with scratch_table(
        with_fits_decimal_flag(trained_models), "learned"
    ) as trained_models:
        shop.store.publish(
            f"{new_run_id()}/export",
            replace={
                EXPORTED_MODELS: MODELS.conform(
                    round_models(trained_models.filter("fits"))
                ),
                QUARANTINED_MODELS: trained_models.filter("NOT fits").drop("fits"),
            },
        )
    exported = shop.store.read(EXPORTED_MODELS).selectExpr(
        MODELS.key, "true AS fits", "a_i", "b_i"
    )
    quarantined = shop.store.read(QUARANTINED_MODELS).selectExpr(
        MODELS.key, "false AS fits"
    )
    return exported.unionByName(quarantined, allowMissingColumns=True)


def retrain_from_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Retrain all models from scratch on the full event log and write them to a new table.

    Use this to recover when the stored models cannot be trusted; their parameters are neither used
    nor modified. Returns one row per product, with its examination count and coefficients.
    """
    shop = Shop(spark, data_dir, store_dir)
    retrained = learn(with_default_model(shop.models), _compute_feedback(shop))
    retrained = retrained.select(*MODELS.columns, "examinations")
    shop.store.publish(f"{new_run_id()}/retrain", replace={RETRAINED_MODELS: retrained})
    thetas = algebra.elements("theta", SHOP_FEATURES.size)
    return solve_models(shop.store.read(RETRAINED_MODELS)).selectExpr(
        "product_code",
        "examinations",
        *(f"{expr} AS theta{n}" for n, expr in enumerate(thetas, 1)),
    )


def pooled_cold_start_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a single cold-start model on the pooled feedback of all products.

    Returns each coefficient with the width of its confidence interval.
    """
    return (
        _train_pooled_model(Shop(spark, data_dir, store_dir))
        .selectExpr("inverse", "posexplode(theta) AS (index, theta)")
        .selectExpr(
            "index + 1 AS dim", "theta", "sqrt(inverse[index][index]) AS theta_width"
        )
    )


def seed_untrained_models(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Warm-start every untrained model with the pooled coefficients instead of zeros.

    Returns the stored models flattened by dimension, with ``seeded`` true for those that changed.
    """
    shop = Shop(spark, data_dir, store_dir)
    seeded = seed(shop.models, _train_pooled_model(shop).first().theta)
    shop.store.publish(
        f"{new_run_id()}/seed", replace={MODELS.name: seeded.drop("seeded")}
    )
    return flatten_by_dimension(
        shop.models.join(seeded.select(MODELS.key, "seeded"), MODELS.key), "seeded"
    )


def _compute_feedback(shop: Shop, update_rule: str = "sum") -> DataFrame:
    clicks = summarise_clicks(with_row_id(shop.events), update_rule)
    return list_feedback(shop.lists, clicks, shop.customers, update_rule)


def _publish_and_report_models(
    shop: Shop, run_id: str | None, feedback: DataFrame
) -> DataFrame:
    feedback = materialize(feedback, "feedback")
    merge_feedback_into_models(shop, f"{run_id or new_run_id()}/learn", feedback)
    models_with_counts = shop.models.join(
        feedback.select("product_code", "examinations"), MODELS.key, "left"
    )
    return flatten_by_dimension(
        round_models(reset_incomplete_models(models_with_counts)),
        "coalesce(examinations, 0) AS examinations",
    )


def _train_pooled_model(shop: Shop) -> DataFrame:
    """Fit and store the pooled model, and return its single row with inverse and theta."""
    pooled_model = fit_pooled_model(_compute_feedback(shop), shop.models)
    shop.store.publish(f"{new_run_id()}/pool", replace={POOLED_MODEL: pooled_model})
    return solve_models(shop.store.read(POOLED_MODEL))
