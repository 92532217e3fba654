"""UCB scoring: expected reward xᵀA⁻¹b plus alpha times the uncertainty √(xᵀA⁻¹x)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import algebra, solver
from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.operators.models import reset_incomplete_models
from shelfrank.operators.skew import PartialBroadcastTable, lookup_numbers

DEFAULT_ALPHA = 1.0


def with_customer_terms(
    df: DataFrame,
    customers: DataFrame,
    features: Features = SHOP_FEATURES,
    *,
    hot: bool = False,
) -> DataFrame:
    """Add the customer terms of x and ``has_customer_row``; an unknown customer's terms are 0.

    Set ``hot`` for a skew-aware join, unless each customer's row count is bounded by their list.
    """
    lookup_df = customers.selectExpr("customer_id", *features.customer, "true AS found")
    join_fn = lookup_numbers if hot else DataFrame.join
    return join_fn(df, lookup_df, "customer_id", "left").selectExpr(
        *df.columns, *features.clean_customer(), "found IS NOT NULL AS has_customer_row"
    )


def with_product_terms(
    df: DataFrame,
    products: DataFrame,
    features: Features = SHOP_FEATURES,
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add the product terms of x and ``has_product_row``; an unknown product's terms are 0.

    Pass a ``sample`` of the products in ``df`` to avoid shuffling the rows of frequent products.
    """
    lookup_df = products.selectExpr("product_code", *features.product, "true AS found")
    if sample is None:
        joined = lookup_numbers(df, lookup_df, "product_code")
    else:
        joined = PartialBroadcastTable(lookup_df, "product_code", sample).lookup(df)
    return joined.selectExpr(
        *df.columns, *features.clean_product(), "found IS NOT NULL AS has_product_row"
    )


def compute_product_weights(
    models: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Invert each model once and keep only the weights needed to score a customer."""
    terms = F.expr(algebra.vector(features.product_terms))
    weights = solver.score_weights(
        "a_i", "b_i", terms, features.size, len(features.customer)
    )
    return (
        reset_incomplete_models(models, features)
        .selectExpr("product_code", "a_i", "b_i", *features.clean_product())
        .select("product_code", weights.alias("weights"))
        .select("product_code", "weights.*")
    )


def score(
    pairs: DataFrame,
    weights: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Add ``raw_score``, ``uncertainty`` and ``ucb_score`` to rows that have customer terms.

    A product without weights falls back to the initial model; a singular model scores 0.
    """
    return apply_weights(
        lookup_numbers(pairs, weights, "product_code"), alpha, features
    )


def apply_weights(
    df: DataFrame, alpha: float = DEFAULT_ALPHA, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Compute the three score columns from the weights and customer terms, and drop the weights."""
    mean_cols, variance_cols = solver.weight_names(len(features.customer))
    z = [*features.customer_terms, "1D"]

    def variance_weight_sql(i: int, j: int) -> str:
        default = int(i == j < len(features.customer))
        return f"coalesce({variance_cols[i, j]}, {default}D)"

    expected_reward = algebra.dot((f"coalesce({name}, 0D)" for name in mean_cols), z)
    variance = algebra.dot(
        z,
        (
            algebra.dot((variance_weight_sql(i, j) for j in range(i, len(z))), z[i:])
            for i in range(len(z))
        ),
    )
    return (
        df.selectExpr(
            "*",
            f"{expected_reward} AS raw_score",
            f"{alpha_literal(alpha)} * sqrt(greatest({variance}, 0D)) AS uncertainty",
        )
        .drop(*mean_cols, *variance_cols.values())
        .selectExpr("*", "raw_score + uncertainty AS ucb_score")
    )


def validate_alpha(alpha: float) -> None:
    """Raise ``ValueError`` unless the exploration parameter is finite and non-negative."""
    if not 0 <= alpha < float("inf"):
        raise ValueError(f"alpha must be a finite number of at least 0, not {alpha}")


def alpha_literal(alpha: float) -> str:
    """Validate the exploration parameter and format it as a SQL double literal."""
    validate_alpha(alpha)
    return f"{float(alpha)}D"


def with_default_score(
    contexts: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Add ``ucb_score`` for the initial model with alpha 1, which equals the L2 norm of x."""
    return contexts.selectExpr("*", f"{algebra.l2_norm(features.terms)} AS ucb_score")
