"""Offline evaluation of the models on held-out feedback."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import algebra, solver
from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.functions.ordering import SCORE_SCALE
from shelfrank.operators.learning import learn, matrix_increment, vector_increment
from shelfrank.operators.models import reset_incomplete_models
from shelfrank.operators.scoring import (
    apply_weights,
    compute_product_weights,
    with_customer_terms,
)
from shelfrank.operators.skew import lookup_numbers

CALIBRATION_BANDS = 10

# Default cutoff date for splitting a log into training and test sets.
FIRST_TEST_DAY = date(2025, 3, 8)


def split_at(
    df: DataFrame, timestamp_col: str, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``split_date`` and rows on or after it; both filters are pushed down."""
    cutoff = f"TIMESTAMP_NTZ '{split_date.isoformat()} 00:00:00'"
    return df.filter(f"{timestamp_col} < {cutoff}"), df.filter(
        f"{timestamp_col} >= {cutoff}"
    )


def compute_calibration(
    examined: DataFrame,
    customers: DataFrame,
    models: DataFrame,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Compare mean predicted and observed rewards in ten equal-width prediction bins.

    ``examined`` is the output of ``get_examined_entries``.
    """
    contexts = with_customer_terms(examined, customers, features)
    weighted = lookup_numbers(
        contexts, compute_product_weights(models, features), "product_code", "inner"
    )
    band_sql = f"least(int(units * {CALIBRATION_BANDS} / {SCORE_SCALE}), {CALIBRATION_BANDS - 1})"
    prediction_sum_sql = f"sum(examinations * units) / {SCORE_SCALE}"
    return (
        apply_weights(weighted, features=features)
        .selectExpr(
            "*", f"rint(least(greatest(raw_score, 0D), 1D) * {SCORE_SCALE}) AS units"
        )
        .groupBy(F.expr(f"{band_sql} AS band"))
        .agg(
            F.expr("sum(examinations) AS examinations"),
            F.expr(f"{prediction_sum_sql} / sum(examinations) AS mean_prediction"),
            F.expr("sum(rewards) / sum(examinations) AS mean_reward"),
        )
    )


def run_ablation(
    train_df: DataFrame,
    test_df: DataFrame,
    products: DataFrame,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Compute the test MSE of models trained from scratch on customer, product and all terms.

    Rewards are binary, so the squared error expands to::

        sum((r - theta^T x)^2) = sum(r) - 2 theta^T sum(r x) + theta^T sum(x x^T) theta

    It can therefore be computed from per-product test feedback without scoring each examination.
    """
    feature_sets = {
        "customer": features.customer_terms,
        "product": features.product_terms,
        "all": features.terms,
    }
    joined = (
        test_df.selectExpr("product_code", "struct(*) AS test")
        .join(
            train_df.selectExpr("product_code", "struct(*) AS train"),
            "product_code",
            "left",
        )
        .join(
            products.selectExpr("product_code", *features.clean_product()),
            "product_code",
        )
    )
    theta_cols, result_exprs = {}, []
    for name, terms in feature_sets.items():
        a_increment = algebra.matrix(matrix_increment(features, terms, "train."))
        a = F.expr(algebra.add_matrices(algebra.identity(len(terms)), a_increment))
        b = F.expr(algebra.vector(vector_increment(features, terms, "train.")))
        theta_cols[f"{name}_theta"] = solver.solve(a, b, len(terms))["theta"]
        theta = algebra.elements(f"{name}_theta", len(terms))
        cross_term = algebra.dot(theta, vector_increment(features, terms, "test."))
        quadratic_term = algebra.dot(
            theta,
            (
                algebra.dot(theta, row)
                for row in matrix_increment(features, terms, "test.")
            ),
        )
        result_exprs.append(f"""struct(
                '{name}' AS feature_set,
                coalesce(sum(test.examinations), 0) AS examinations,
                sum(test.rewards - 2 * {cross_term} + {quadratic_term}) / sum(test.examinations)
                    AS mean_squared_error)""")
    return (
        joined.withColumns(theta_cols)
        .selectExpr(f"{algebra.vector(result_exprs)} AS results")
        .selectExpr("inline(results)")
    )


def compute_drift(
    models: DataFrame, feedback: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Compute the L2 norms of the old theta, new theta and their difference per examined product."""
    baseline = reset_incomplete_models(models, features).selectExpr(
        "* EXCEPT (complete)", "a_i AS old_a", "b_i AS old_b"
    )
    old_theta, new_theta = (
        algebra.elements(name, features.size) for name in ("old_theta", "new_theta")
    )
    theta_delta = [
        f"({new} - {old})" for new, old in zip(new_theta, old_theta, strict=True)
    ]
    return (
        learn(baseline, feedback, features)
        .filter("examinations > 0")
        .select(
            "product_code",
            "examinations",
            solver.solve("old_a", "old_b", features.size)["theta"].alias("old_theta"),
            solver.solve("a_i", "b_i", features.size)["theta"].alias("new_theta"),
        )
        .selectExpr(
            "product_code",
            "examinations",
            f"{algebra.l2_norm(old_theta)} AS norm_before",
            f"{algebra.l2_norm(new_theta)} AS norm_after",
            f"{algebra.l2_norm(theta_delta)} AS theta_shift",
        )
    )
