"""Find each customer's top-k products in the whole catalog without scoring every pair.

Customers with similar features share the same few top products. They are grouped into cells, and
each cell keeps a shortlist of products that could still be in the top k for one of its customers.
While the shortlists are long, each cell's bounding box is bisected along every axis, and each child
cell inherits its parent's shortlist. A product is pruned only when score bounds prove that enough
others score higher everywhere in the cell. Refinement therefore affects the cost, never the result.

The cost per cell is O(2^d) for d customer features, so this suits only a small number of them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.functions.bounds import ScoreBounds, top_k_mask, candidate_mask
from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.operators.ranking import select_top_candidates
from shelfrank.operators.scoring import (
    DEFAULT_ALPHA,
    compute_product_weights,
    validate_alpha,
)
from shelfrank.operators.skew import KeySalter, lookup
from shelfrank.sources.files import materialize, scratch_tables

# Refinement stops once the average customer has at most this many candidates per slot.
SHORT_ENOUGH = 50

# Shortlists longer than this are split into chunks (``portion``) processed by separate tasks.
PORTION_SIZE = 10_000

# Approximate number of scores held in memory at once.
BLOCK_SIZE = 500_000


def top_products(
    customers: DataFrame,
    models: DataFrame,
    slots: int,
    alpha: float = DEFAULT_ALPHA,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Return each customer's top ``slots`` products and scores, matching an exhaustive search."""
    validate_alpha(alpha)
    root_cell = "0L AS parent", "0L AS cell"
    assignments = customers.selectExpr(
        "customer_id", *features.clean_customer(), *root_cell
    )
    weights = _limit_tied_products(compute_product_weights(models, features), slots)
    with scratch_tables() as materializer:
        shortlists = materializer(
            weights.selectExpr("*", "0L AS cell", "1L AS members"), "shortlists"
        )
        cells, cell_count = _summarise_cells(assignments, features), 0
        while _candidates_per_customer(shortlists) > SHORT_ENOUGH * slots:
            refined = materializer(
                _split_cells(assignments, cells, features), "placed-customers"
            )
            cells = materializer(_summarise_cells(refined, features), "cells")
            previous_count, cell_count = cell_count, cells.count()
            if cell_count == previous_count:
                break  # Every cell has shrunk to a single point.
            boxes = cells.selectExpr(
                "parent AS cell", "cell AS child", "members", "low", "high"
            )
            pruned = _prune_shortlists(shortlists, boxes, slots, alpha, features)
            assignments, shortlists = refined, materializer(pruned, "shortlists")
        candidates = _select_top_products(
            shortlists, assignments, slots, alpha, features
        )
        return materialize(select_top_candidates(candidates, slots), "top-products")


def _limit_tied_products(weights: DataFrame, slots: int) -> DataFrame:
    """Keep the first ``slots`` codes among products with equal weights, since they always tie.

    Spark applies this limit in each task before the shuffle, so large tie groups do not cause skew.
    """
    weight_cols = ", ".join(name for name in weights.columns if name != "product_code")
    rank_expr = f"row_number() OVER (PARTITION BY {weight_cols} ORDER BY product_code)"
    return (
        weights.selectExpr("*", f"{rank_expr} AS place")
        .where(f"place <= {slots:d}")
        .drop("place")
    )


def _split_cells(
    assignments: DataFrame, cells: DataFrame, features: Features
) -> DataFrame:
    """Split each cell at its centre and reassign its customers to the child cells."""
    split_conditions = (
        f"{term} > centre[{axis}]" for axis, term in enumerate(features.customer_terms)
    )
    return lookup(
        assignments, cells.select("cell", "centre"), ["cell"], "inner"
    ).selectExpr(
        "customer_id",
        *features.customer_terms,
        "cell AS parent",
        f"xxhash64(cell, {', '.join(split_conditions)}) AS cell",
    )


def _summarise_cells(assignments: DataFrame, features: Features) -> DataFrame:
    """Return each ``cell`` with its ``parent``, ``members`` count, bounding box and centre."""
    terms = features.customer_terms
    return assignments.groupBy("parent", "cell").agg(
        F.count("*").alias("members"),
        F.array(*map(F.min, terms)).alias("low"),
        F.array(*map(F.max, terms)).alias("high"),
        F.array(*(F.min(term) / 2 + F.max(term) / 2 for term in terms)).alias("centre"),
    )


def _candidates_per_customer(shortlists: DataFrame) -> float:
    lengths = shortlists.groupBy("cell", "members").count()
    return (
        lengths.selectExpr("sum(double(members) * count) / sum(members)").first()[0]
        or 0.0
    )


def _prune_shortlists(
    shortlists: DataFrame,
    boxes: DataFrame,
    slots: int,
    alpha: float,
    features: Features,
) -> DataFrame:
    """Propagate each cell's shortlist to its child cells, pruning dominated products.

    Any ``slots`` better products rule one out, so each chunk can be pruned independently.
    """
    arrow_schema = to_arrow_schema(shortlists.schema)

    def prune_for_children(products: pa.Table, children: pa.Table) -> pa.Table:
        keep_mask = np.zeros((len(children), len(products)), dtype=bool)
        products = products.sort_by("product_code")
        bounds = ScoreBounds(products, alpha, len(features.customer))
        for child_mask, box in zip(keep_mask, children.to_pylist(), strict=True):
            child_mask[:] = candidate_mask(
                *bounds.at_corners(box["low"], box["high"]), slots
            )
        child_idx, product_idx = np.nonzero(keep_mask)
        return (
            products.drop_columns(["cell", "members", "portion"])
            .take(product_idx)
            .append_column("cell", children["child"].take(child_idx))
            .append_column("members", children["members"].take(child_idx))
            .cast(arrow_schema)
        )

    product_salter = KeySalter(shortlists, "cell", "portion", PORTION_SIZE)
    return (
        product_salter.spread(shortlists, by="product_code")
        .groupBy("cell", "portion")
        .cogroup(product_salter.replicate(boxes).groupBy("cell", "portion"))
        .applyInArrow(prune_for_children, shortlists.schema)
    )


def _select_top_products(
    shortlists: DataFrame,
    assignments: DataFrame,
    slots: int,
    alpha: float,
    features: Features,
) -> DataFrame:
    """Return each customer's top ``slots`` products from every chunk of their cell's shortlist."""
    schema = assignments.select("customer_id", F.lit(0.0).alias("ucb_score")).schema
    schema.add(shortlists.schema["product_code"])
    arrow_schema = to_arrow_schema(schema)

    def select_top_k(products: pa.Table, customers: pa.Table) -> pa.Table:
        products = products.sort_by("product_code")
        bounds = ScoreBounds(products, alpha, len(features.customer))
        k = min(slots, len(products))
        results = [arrow_schema.empty_table()]
        for batch in customers.to_batches(BLOCK_SIZE // len(products) + 1) if k else []:
            scores = bounds.exact(
                np.column_stack([batch[x] for x in features.customer_terms])
            )
            customer_idx, product_idx = np.nonzero(top_k_mask(scores, k))
            columns = {
                "customer_id": batch["customer_id"].take(customer_idx),
                "ucb_score": scores[customer_idx, product_idx],
                "product_code": products["product_code"].take(product_idx),
            }
            results.append(pa.table(columns).cast(arrow_schema))
        return pa.concat_tables(results)

    product_salter = KeySalter(shortlists, "cell", "portion", PORTION_SIZE)
    customer_salter = KeySalter(assignments, "cell")
    salted_products = customer_salter.replicate(
        product_salter.spread(shortlists, by="product_code")
    )
    salted_customers = product_salter.replicate(
        customer_salter.spread(assignments, by="customer_id")
    )
    keys = ("cell", "portion", "lane")
    return (
        salted_products.groupBy(*keys)
        .cogroup(salted_customers.groupBy(*keys))
        .applyInArrow(select_top_k, schema)
    )
