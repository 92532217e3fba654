"""Prequential (test-then-train) evaluation: each examination is predicted from all earlier events.

A model is just a running sum, so a product's history need not be processed sequentially. A hot
product's history is split into slices, Spark computes the model state at the start of each, and the
slices are replayed in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import algebra, solver
from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.operators.cascade import explode_examinations
from shelfrank.operators.clicks import as_clicks, count_clicks
from shelfrank.operators.learning import learn, moment_exprs, aggregate_product_feedback
from shelfrank.operators.lists import to_shown_lists
from shelfrank.operators.models import reset_incomplete_models
from shelfrank.operators.scoring import with_customer_terms
from shelfrank.operators.skew import KeySalter, preceding_slices_window, with_slices
from shelfrank.sources.files import materialize, scratch_table

ARRIVAL_ORDER = ("received_ts", "event_id")


def compute_prediction_errors(
    lists: DataFrame,
    events: DataFrame,
    customers: DataFrame,
    models: DataFrame,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Compute the mean squared error of predicted rewards for each examined product in ``models``."""
    with scratch_table(
        _build_examination_history(lists, events, customers, features), "examinations"
    ) as history:
        return materialize(_compute_replay_errors(history, models, features), "errors")


def _compute_replay_errors(
    history: DataFrame, models: DataFrame, features: Features
) -> DataFrame:
    sliced = with_slices(history, "product_code", list(ARRIVAL_ORDER)).drop("place")
    return (
        sliced.unionByName(
            _build_slice_headers(sliced, models, features), allowMissingColumns=True
        )
        .fillna(0, "slice")
        .repartition("product_code", "slice")
        .sortWithinPartitions("product_code", "slice", *ARRIVAL_ORDER)
        .drop("slice", "received_ts")
        # Use empty arrays: Spark's Arrow conversion takes quadratic time on long runs of null arrays.
        .withColumn("head", F.expr("coalesce(head, array())"))
        .mapInArrow(
            partial(_replay_slices, features=features),
            "product_code string, examinations bigint, squared_error double",
        )
        .filter("examinations > 0")
        .groupBy("product_code")
        .agg(
            F.sum("examinations").alias("examinations"),
            (F.sum("squared_error") / F.sum("examinations")).alias(
                "mean_squared_error"
            ),
        )
    )


def _build_examination_history(
    lists: DataFrame, events: DataFrame, customers: DataFrame, features: Features
) -> DataFrame:
    """Return each event's examinations, with duplicate events aggregated into the counts."""
    shown_lists = with_customer_terms(to_shown_lists(lists), customers, features)
    salter = KeySalter(as_clicks(events), "customer_id")
    return (
        explode_examinations(
            count_clicks(events, per=ARRIVAL_ORDER), shown_lists, salter
        )
        .filter("product_code IS NOT NULL")
        .selectExpr(
            "product_code",
            *ARRIVAL_ORDER,
            *features.customer_terms,
            "clicks AS examinations",
            "clicks * reward AS rewards",
        )
    )


def _build_slice_headers(
    sliced: DataFrame, models: DataFrame, features: Features
) -> DataFrame:
    """Build a header row for each slice of a known product; its null timestamp sorts it first.

    ``head`` holds the slice's initial model as row-major [A | b], followed by the product terms.
    """
    slice_feedback = aggregate_product_feedback(
        sliced.filter("slice IS NOT NULL"), features, per=("slice",)
    )
    preceding_feedback = slice_feedback.withColumns(
        {
            name: F.sum(name).over(preceding_slices_window("product_code"))
            for name in moment_exprs(features)
        }
    )
    matrix_rows = (f"a_i[{i}], array(b_i[{i}])" for i in range(features.size))
    header_sql = (
        f"concat({', '.join(matrix_rows)}, {algebra.vector(features.product_terms)})"
    )
    return (
        reset_incomplete_models(learn(models, preceding_feedback, features), features)
        .selectExpr("*", *features.clean_product())
        .selectExpr("product_code", "slice", f"{header_sql} AS head")
    )


def _replay_slices(
    batches: Iterator[pa.RecordBatch], features: Features
) -> Iterator[pa.RecordBatch]:
    """Sum squared errors per slice, holding one Arrow batch and one open slice's state in memory.

    Models are stored as augmented matrices [A | b], with the batch rows along the last axis.
    Index 0 of each state array is carried over from the previous batch.
    """
    size = features.size
    product_size = len(features.product)
    model_size = size * (size + 1)
    models = np.eye(size, size + 1)[:, :, None]
    codes = pa.nulls(1, pa.string())
    product_terms = np.zeros((1, product_size))
    event_ids = pa.nulls(1, pa.int64())
    predictions = np.zeros(1)
    for batch in batches:
        is_header = _arrow_to_numpy(batch["head"].value_lengths()) > 0
        headers = solver.arrow_to_numpy(
            batch["head"].filter(is_header), model_size + product_size
        )
        slice_idx = np.cumsum(is_header)
        codes = pa.concat_arrays(
            [codes[-1:], batch["product_code"].filter(is_header).cast("string")]
        )
        product_terms = np.concatenate([product_terms[-1:], headers[:, model_size:]])

        # Products without a model have no header and fall into the previous slice, so mask them out.
        has_model = _arrow_to_numpy(
            pc.equal(batch["product_code"], codes.take(slice_idx))
        )
        examinations = _arrow_to_numpy(batch["examinations"]) * has_model
        rewards = _arrow_to_numpy(batch["rewards"]) * has_model
        customer_terms = [
            _arrow_to_numpy(batch[term]) for term in features.customer_terms
        ]
        x = np.vstack([*customer_terms, product_terms[slice_idx].T])

        increments = x[:, None] * np.vstack([examinations * x, rewards])
        increments[:, :, is_header] = headers[:, :model_size].T.reshape(
            size, size + 1, len(headers)
        )
        models = np.concatenate([models[:, :, -1:], increments], axis=2)
        for slice_models in np.split(models, np.flatnonzero(is_header) + 1, axis=2):
            np.cumsum(slice_models, axis=2, out=slice_models)
        row_predictions = solver.expected_rewards(models[:, :, :-1], x)

        # All examinations of an event use the model from before that event, to avoid label leakage.
        event_ids = pa.concat_arrays([event_ids[-1:], batch["event_id"]])
        is_same_event = _arrow_to_numpy(pc.equal(event_ids[1:], event_ids[:-1]))
        event_start_idx = np.maximum.accumulate(
            np.where(is_same_event, 0, np.arange(len(batch)) + 1)
        )
        predictions = np.concatenate([predictions[-1:], row_predictions])[
            event_start_idx
        ]

        squared_errors = (
            rewards * (1 - predictions) ** 2 + (examinations - rewards) * predictions**2
        )
        yield pa.record_batch(
            {
                "product_code": codes,
                "examinations": np.bincount(slice_idx, examinations, len(codes)).astype(
                    np.int64
                ),
                "squared_error": np.bincount(slice_idx, squared_errors, len(codes)),
            }
        )


def _arrow_to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean Arrow column to NumPy, filling nulls with 0 or false."""
    return column.fill_null(pa.scalar(0).cast(column.type)).to_numpy(
        zero_copy_only=False
    )
