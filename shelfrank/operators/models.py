"""Per-product linear models, stored as a matrix A in ``a_i`` and a vector b in ``b_i``.

The default model is the identity matrix and the zero vector. It is used whenever a product's model
is missing or incomplete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import algebra, solver
from shelfrank.functions.context import SHOP_FEATURES, Features

# Scale and exclusive magnitude limit of the model table's element type, decimal(10,6).
DECIMAL_SCALE = 6
DECIMAL_ABS_LIMIT = 10_000


def cast_models_to_double(models: DataFrame) -> DataFrame:
    """Cast the model arrays to double, which keeps all stored digits and avoids overflow in updates."""
    return models.withColumns(
        {
            "a_i": F.expr("cast(a_i AS array<array<double>>)"),
            "b_i": F.expr("cast(b_i AS array<double>)"),
        }
    )


def is_complete_sql(features: Features = SHOP_FEATURES) -> str:
    """Build a SQL predicate that checks both arrays have the expected shape and no nulls."""
    size = features.size
    return f"({algebra.is_valid_matrix('a_i', size)} AND {algebra.is_valid_vector('b_i', size)})"


def with_default_model(
    products: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Set the default model on every row, overwriting any existing model."""
    a = algebra.identity(features.size)
    b = algebra.zeros(features.size)
    return products.withColumns({"a_i": F.expr(a), "b_i": F.expr(b)})


def reset_incomplete_models(
    models: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Replace incomplete models with the default model; ``complete`` is false for those rows."""
    return (
        cast_models_to_double(models)
        .withColumn("complete", F.expr(is_complete_sql(features)))
        .withColumns(
            {
                "a_i": F.expr(f"if(complete, a_i, {algebra.identity(features.size)})"),
                "b_i": F.expr(f"if(complete, b_i, {algebra.zeros(features.size)})"),
            }
        )
    )


def initialize_model_table(
    models: DataFrame, catalog: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Return a complete model for every product in either table, preserving the model column types.

    ``outcome`` is 'inserted' for a new product from the catalog, 'reset' for one whose model was
    incomplete, and 'kept' otherwise.
    """
    dtypes = dict(models.dtypes)
    defaults = {
        "a_i": algebra.identity(features.size),
        "b_i": algebra.zeros(features.size),
    }
    existing = models.selectExpr(
        "*", f"if({is_complete_sql(features)}, 'kept', 'reset') AS outcome"
    )
    new_products = catalog.join(models, "product_code", "left_anti").selectExpr(
        "*", "'inserted' AS outcome"
    )
    return existing.unionByName(new_products, allowMissingColumns=True).withColumns(
        {
            name: F.expr(
                f"if(outcome = 'kept', {name}, cast({default_sql} AS {dtypes[name]}))"
            )
            for name, default_sql in defaults.items()
        }
    )


def is_untrained_sql(features: Features = SHOP_FEATURES) -> str:
    """Build a SQL predicate that checks whether a complete model equals the default model."""
    return f"(a_i = {algebra.identity(features.size)} AND b_i = {algebra.zeros(features.size)})"


def seed(
    models: DataFrame, theta: list[float], features: Features = SHOP_FEATURES
) -> DataFrame:
    """Warm-start untrained models with the coefficients ``theta`` and flag them as ``seeded``.

    A remains the identity, so uncertainty is unchanged and new feedback soon outweighs the prior.
    """
    return (
        reset_incomplete_models(models, features)
        .selectExpr(*models.columns, f"{is_untrained_sql(features)} AS seeded")
        .withColumn(
            "b_i", F.when(F.col("seeded"), F.lit(theta)).otherwise(F.col("b_i"))
        )
    )


def solve_models(models: DataFrame, features: Features = SHOP_FEATURES) -> DataFrame:
    """Reset incomplete models, then add ``inverse``, coefficients ``theta`` and a ``singular`` flag."""
    solution = solver.solve("a_i", "b_i", features.size)
    with_solution = reset_incomplete_models(models, features).withColumn(
        "solution", solution
    )
    return with_solution.select("*", "solution.*").drop("solution")


def round_models(models: DataFrame) -> DataFrame:
    """Round all model elements to ``DECIMAL_SCALE`` places using half-even rounding."""
    return models.withColumns(
        {
            "a_i": F.expr(algebra.round_matrix("a_i", DECIMAL_SCALE)),
            "b_i": F.expr(algebra.round_vector("b_i", DECIMAL_SCALE)),
        }
    )


def with_fits_decimal_flag(models: DataFrame) -> DataFrame:
    """Add ``fits``: whether every element of a complete model fits the decimal type once rounded."""
    max_abs_sql = "array_max(transform(concat(flatten(a_i), b_i), cell -> abs(cell)))"
    fits_sql = (
        f"{algebra.round_half_even(max_abs_sql, DECIMAL_SCALE)} < {DECIMAL_ABS_LIMIT}"
    )
    return models.withColumn("fits", F.expr(fits_sql))


def flatten_by_dimension(
    models: DataFrame, *extra_cols: str, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Explode complete models to one row per ``dim``, with that row of A in a1, a2, ... and ``b``."""
    elements = algebra.elements("cells", features.size)
    # An inner explode would make Spark recompute each matrix just to check that it is not empty.
    exploded = cast_models_to_double(models).selectExpr(
        "*", "posexplode_outer(a_i) AS (index, cells)"
    )
    return exploded.selectExpr(
        "product_code",
        "index + 1 AS dim",
        *(f"{element} AS a{dim}" for dim, element in enumerate(elements, 1)),
        "b_i[index] AS b",
        *extra_cols,
    )


def compute_model_health(
    models: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Return each model's ``model_status``, plus the determinant and inverse trace if it is valid."""
    status_sql = f"""
        CASE WHEN NOT complete THEN 'incomplete'
             WHEN found.singular THEN 'singular'
             WHEN NOT found.symmetric THEN 'asymmetric'
             WHEN NOT found.definite THEN 'indefinite'
             WHEN {is_untrained_sql(features)} THEN 'untrained'
             ELSE 'ok' END"""
    is_valid = "model_status IN ('untrained', 'ok')"
    return (
        reset_incomplete_models(models, features)
        .withColumn("found", solver.diagnose("a_i", features.size))
        .withColumn("model_status", F.expr(status_sql))
        .selectExpr(
            "product_code",
            "model_status",
            f"if({is_valid}, found.determinant, NULL) AS determinant",
            f"if({is_valid}, found.inverse_trace, NULL) AS inverse_trace",
        )
    )
