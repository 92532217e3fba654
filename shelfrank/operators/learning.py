"""Model updates: each examination adds x x^T to its product's A and reward * x to its b.

Both updates are additive, and a product's terms are constant across its examinations. It is
therefore enough to sum the moments of the customer terms per product (the product's "feedback") and
multiply by the product terms afterwards. The sums have a fixed size and are partially aggregated
before the shuffle, so a hot product costs one row per task, and individual examinations are never
joined to the models.
"""

from collections.abc import Iterable
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import algebra
from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.operators.cascade import (
    get_examined_segments,
    get_last_examinations,
    explode_segments,
)
from shelfrank.operators.clicks import count_clicks, number_clicks
from shelfrank.operators.models import is_complete_sql, cast_models_to_double
from shelfrank.operators.scoring import with_customer_terms

# Whether a product's model is updated from all its examinations in a batch or only the last one.
UPDATE_RULES = ("sum", "last")


def require_update_rule(update_rule: str) -> None:
    """Raise ``ValueError`` if ``update_rule`` is not supported."""
    if update_rule not in UPDATE_RULES:
        raise ValueError(
            f"update_rule must be one of {UPDATE_RULES}, not {update_rule!r}"
        )


def summarise_clicks(events: DataFrame, update_rule: str = "sum") -> DataFrame:
    """Aggregate cart events into the click summary required by ``update_rule``."""
    require_update_rule(update_rule)
    if update_rule == "last":
        return count_clicks(
            number_clicks(events), F.expr("max(click_sequence) AS click_sequence")
        )
    return count_clicks(events)


def moment_exprs(features: Features = SHOP_FEATURES) -> dict[str, str]:
    """Map each feedback column to the SQL expression for one row's contribution to it.

    For instance, ``examinations_x1_x2`` sums ``examinations * x1 * x2`` and ``rewards_x3`` sums
    ``rewards * x3``.
    """
    terms = features.customer_terms
    low_order = [(), *((term,) for term in terms)]
    moments = [
        *(
            ("examinations", *factors)
            for factors in [*low_order, *combinations_with_replacement(terms, 2)]
        ),
        *(("rewards", *factors) for factors in low_order),
    ]
    return {"_".join(factors): algebra.product_of(*factors) for factors in moments}


def aggregate_product_feedback(
    examined: DataFrame,
    features: Features = SHOP_FEATURES,
    *,
    per: tuple[str, ...] = (),
    also_sum: tuple[str, ...] = (),
) -> DataFrame:
    """Sum rows with customer terms, ``examinations`` and ``rewards`` into per-product feedback."""
    row_exprs = {**moment_exprs(features), **{name: name for name in also_sum}}
    agg_exprs = (F.expr(f"sum({expr}) AS {name}") for name, expr in row_exprs.items())
    return examined.groupBy("product_code", *per).agg(*agg_exprs)


def list_feedback(
    lists: DataFrame,
    clicks: DataFrame,
    customers: DataFrame,
    update_rule: str = "sum",
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Compute feedback from summarised clicks on ``lists``, including null and unknown products."""
    if update_rule == "last":
        examined = with_customer_terms(
            get_last_examinations(lists, clicks), customers, features
        )
    else:
        segments = get_examined_segments(lists, clicks)
        examined = explode_segments(with_customer_terms(segments, customers, features))
    return aggregate_product_feedback(
        examined, features, also_sum=("matches", "position_sum")
    )


def increment(
    weight_col: str, terms: Iterable[str], features: Features, prefix: str = ""
) -> str:
    """Build SQL for sum(weight * prod(terms)) on a row with feedback and product terms.

    ``weight_col`` is 'examinations' or 'rewards'; ``prefix`` qualifies feedback nested in a struct.
    For example, the element of A for customer term x2 and product term x5 is incremented by
    ``examinations_x2 * x5``.
    """
    sorted_terms = sorted(terms, key=features.terms.index)
    moment_col = "_".join(
        [
            weight_col,
            *(term for term in sorted_terms if term in features.customer_terms),
        ]
    )
    product_terms = (term for term in sorted_terms if term in features.product_terms)
    return algebra.product_of(f"coalesce({prefix}{moment_col}, 0D)", *product_terms)


def matrix_increment(
    features: Features, terms: list[str] | None = None, prefix: str = ""
) -> list[list[str]]:
    """Build SQL for each element of sum(x x^T) over ``terms`` (all terms by default)."""
    terms = terms or features.terms
    return [
        [increment("examinations", (p, q), features, prefix) for q in terms]
        for p in terms
    ]


def vector_increment(
    features: Features, terms: list[str] | None = None, prefix: str = ""
) -> list[str]:
    """Build SQL for each element of sum(reward * x) over ``terms`` (all terms by default)."""
    return [
        increment("rewards", [term], features, prefix)
        for term in terms or features.terms
    ]


def apply_feedback(
    models: DataFrame,
    feedback: DataFrame,
    features: Features = SHOP_FEATURES,
    how: str = "full",
) -> DataFrame:
    """Join feedback to the models and return the updated models in double precision.

    An examined product is updated from its stored model, or from the default model if that is
    incomplete; an unexamined one is unchanged. ``known`` is false for products not in ``models``.
    ``examinations``, ``rewards`` and other feedback totals are passed through, 0 if unexamined.
    """
    internal_cols = moment_exprs(features).keys() - {"examinations", "rewards"}
    metric_cols = [
        name
        for name in feedback.columns
        if name not in {"product_code", *internal_cols}
    ]
    a = algebra.add_matrices(
        f"if(complete, a_i, {algebra.identity(features.size)})", "a_gain"
    )
    b = algebra.add_vectors(
        f"if(complete, b_i, {algebra.zeros(features.size)})", "b_gain"
    )
    update_exprs = {
        "a_i": f"if(examinations > 0, {a}, a_i) AS a_i",
        "b_i": f"if(examinations > 0, {b}, b_i) AS b_i",
    }
    return (
        cast_models_to_double(models)
        .selectExpr("*", "true AS known")
        .join(feedback, "product_code", how)
        .selectExpr("*", *features.clean_product())
        .selectExpr(
            *models.columns,
            *metric_cols,
            "known",
            f"{algebra.matrix(matrix_increment(features))} AS a_gain",
            f"{algebra.vector(vector_increment(features))} AS b_gain",
        )
        .selectExpr("*", f"{is_complete_sql(features)} AS complete")
        .selectExpr(
            *(update_exprs.get(name, name) for name in models.columns),
            *(f"coalesce({name}, 0) AS {name}" for name in metric_cols),
            "known IS NOT NULL AS known",
        )
    )


def learn(
    models: DataFrame, feedback: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Return the updated model table, ignoring feedback for products that are not in it."""
    return apply_feedback(models, feedback, features, "left").drop("known")


def learn_and_upsert(
    models: DataFrame,
    feedback: DataFrame,
    catalog: DataFrame,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Like ``learn``, but insert a model, flagged ``inserted``, for examined products without one.

    Inserted rows store the catalog features as used in training, with missing values set to 0.
    """
    new_products = catalog.join(models, "product_code", "left_anti")
    candidates = models.selectExpr("*", "true AS stored").unionByName(
        new_products.select("product_code", *features.product), allowMissingColumns=True
    )
    feature_exprs = {
        name: F.expr(f"if(inserted, {term}, {name})")
        for name, term in zip(features.product, features.product_terms, strict=True)
    }
    return (
        apply_feedback(candidates, feedback, features)
        .filter("stored OR (examinations > 0 AND product_code IS NOT NULL)")
        .selectExpr("*", "stored IS NULL AS inserted", *features.clean_product())
        .withColumns(feature_exprs)
        .drop("stored", "known", *features.product_terms)
    )


def fit_pooled_model(
    feedback: DataFrame, products: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Update the default model with all products' feedback; return one row of ``a_i`` and ``b_i``."""
    terms = features.terms
    increments = {
        f"a_{p}_{q}": increment("examinations", (p, q), features)
        for p, q in combinations_with_replacement(terms, 2)
    } | {f"b_{term}": increment("rewards", [term], features) for term in terms}
    a = algebra.matrix(
        [
            f"a_{terms[min(i, j)]}_{terms[max(i, j)]} + {int(i == j)}"
            for j in range(features.size)
        ]
        for i in range(features.size)
    )
    return (
        feedback.join(
            products.select("product_code", *features.product), "product_code", "left"
        )
        .selectExpr("*", *features.clean_product())
        .selectExpr(
            *(
                f"coalesce(sum({expr}), 0D) AS {name}"
                for name, expr in increments.items()
            )
        )
        .selectExpr(
            f"{a} AS a_i", f"{algebra.vector(f'b_{term}' for term in terms)} AS b_i"
        )
    )
