"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Unlabelled text is a mixture of clean and toxic text with a known class prior, so the loss on clean
text can be estimated as the loss on the mixture minus its toxic share. A flexible model would
overfit and drive that estimate below zero; the non-negative risk estimator reverses the gradient
when it does (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

Terms are words and word prefixes, which generalize to unseen inflections. Each term is a feature,
with a second feature for high term frequency, since some words are toxic only when used heavily.
Spark counts the features and selects all informative ones, NumPy fits their weights on a bounded
sample, and scoring is a single pass with no shuffle. Each near-duplicate cluster counts as one
example; otherwise its harmless words would appear predictive.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.columns import or_empty
from shelfrank.llm.jaccard_join import cluster_near_duplicates
from shelfrank.llm.scratch import workspace
from shelfrank.llm.shards import rebatch
from shelfrank.llm.words import (
    BYTE_MASKS,
    SLICE_BYTES,
    Words,
    hash_normalized_words,
    iter_text_slices,
)
from shelfrank.operators.skew import lookup
from shelfrank.sources.files import Materializer

# Lengths, in bytes, of the word prefixes used as terms.
STEM_BYTES = (4, 5, 6, 7, 8)

# A repeated term with at least this relative frequency adds a feature, flagged in the lowest bit.
DENSE_TERM_THRESHOLD = 0.007
_DENSE_FLAG = np.uint64(1)

# Minimum log-likelihood ratio in favour of the toxic class for a feature to be selected.
MIN_EVIDENCE = 3.0

# Maximum log odds for a text that has none of the selected features.
MAX_BIAS = -2.0

TRAINING_STEPS = 300
LEARNING_RATE = 0.1

# Regularization coefficients for w and w**2 / 2, relative to the loss of one toxic example.
L1_PENALTY = 0.05
L2_PENALTY = 0.1


class ToxicityModel(NamedTuple):
    """Linear model: log odds are ``bias`` plus the sum of weight * log2(1 + count) over features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class TrainingExamples(NamedTuple):
    """Sparse document-feature matrix in COO format, with a mask of confirmed toxic documents."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    confirmed: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_toxic: int = 5_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Fit a model on documents (doc_id, text), with ``labels`` (doc_id, toxic) of 1 as positives.

    Up to ``max_toxic`` positives and ``max_unlabelled`` of all documents are sampled, untruncated,
    by text hash, so duplicate texts and rows count once. Clusters from ``cluster_near_duplicates``
    also count once: positives are deduplicated before sampling and unlabelled texts after. Every
    feature that reaches ``MIN_EVIDENCE`` in this sample is used.

    ``prior`` is the fraction of toxic texts in the corpus, counting each cluster once. It defaults
    to the toxic fraction of the labelled texts, which is the only use of 0 labels. Set it
    explicitly if only toxic texts are labelled.

    A text with conflicting labels is toxic. Null labels and labels with a null or unknown doc_id
    are ignored. Null text is treated as empty. With no positives, the model scores everything 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError(f"the prior must lie between 0 and 1, not at {prior}")
    texts = documents.select(
        "doc_id", F.xxhash64(or_empty("text")).alias("text_hash"), "text"
    )
    with workspace(documents.sparkSession) as materialize:
        hashes = materialize(texts.drop("text"), "text-hashes")
        valid_labels = labels.selectExpr("doc_id", "int(toxic) = 1 AS toxic").dropna()
        labelled = materialize(
            hashes.join(valid_labels.distinct(), "doc_id")
            .groupBy("text_hash")
            .agg(F.bool_or("toxic").alias("toxic")),
            "judged",
        )
        if labelled.where("toxic").isEmpty():
            return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -math.inf)

        positives = labelled.where("toxic").select(
            "text_hash", F.lit(True).alias("confirmed")
        )
        candidates = materialize(
            positives.union(_sample_texts(hashes, max_unlabelled, False)), "candidates"
        )
        candidate_texts = _fetch_candidate_texts(candidates, texts, materialize)
        clusters = cluster_near_duplicates(
            candidate_texts.selectExpr("text_hash AS doc_id", "text")
        )
        cluster_ids = clusters.selectExpr(
            "doc_id AS text_hash", "component_id AS family"
        )
        members = materialize(candidates.join(cluster_ids, "text_hash"), "families")

        representatives = members.groupBy("family", "confirmed").agg(
            F.min("text_hash").alias("text_hash")
        )
        sampled_hashes = _sample_texts(
            representatives.where("confirmed"), max_toxic, True
        )
        sampled_hashes = materialize(
            sampled_hashes.unionByName(
                representatives.where("NOT confirmed").drop("family")
            ),
            "drawn",
        )
        sample = candidate_texts.join(F.broadcast(sampled_hashes), "text_hash")
        prior = prior or _estimate_toxic_prior(labelled, members.where("NOT confirmed"))
        features = _select_features(sample, prior)
        return ToxicityModel(
            features, *train(_build_examples(sample, features), len(features), prior)
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 that depends only on the row's full text.

    Null or empty text scores the same as text with no selected features. Duplicate rows get
    identical scores and empty input gives empty output. An existing ``toxicity`` column is replaced
    and all other columns are preserved.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows, columns, values = _feature_matrix(texts, model.features)
        weighted_sums = np.bincount(rows, values * model.weights[columns], len(texts))
        return pa.array(_sigmoid(model.bias + weighted_sums))

    return documents.withColumn("toxicity", score("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    scored = score_toxicity(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("toxicity") < threshold).select("row.*")


def train(
    examples: TrainingExamples, feature_count: int, prior: float
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam and return the weights and bias.

    Toxic text uses logistic loss, whose gradient does not vanish on misclassified examples. Clean
    text uses sigmoid loss, which is bounded and so limits the effect of an error in the prior.
    Weights are constrained to be non-negative, so harmless words never offset offensive ones.
    """
    rows, columns, values, is_positive = examples
    # An underestimated prior treats toxic text as clean, while the non-negativity constraint absorbs
    # an overestimate. So raise the prior by two standard errors for this sample size.
    prior = min(prior * (1 + 2 / math.sqrt(is_positive.sum())), (1 + prior) / 2)
    toxic_weights = prior * is_positive / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    theta = np.append(np.zeros(feature_count), MAX_BIAS)
    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)
    for step in range(1, TRAINING_STEPS + 1):
        probs = _sigmoid(
            theta[-1] + np.bincount(rows, values * theta[columns], len(is_positive))
        )
        clean_grads = clean_weights * probs * (1 - probs)
        is_overfitted = clean_weights @ probs < 0
        logit_grads = (
            -clean_grads if is_overfitted else clean_grads - toxic_weights * (1 - probs)
        )
        penalty_grads = (
            (L1_PENALTY + L2_PENALTY * theta[:-1]) * prior / is_positive.sum()
        )
        weight_grads = np.bincount(columns, values * logit_grads[rows], feature_count)
        gradient = np.append(weight_grads + penalty_grads, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        theta -= LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        theta = np.append(np.maximum(theta[:-1], 0), min(theta[-1], MAX_BIAS))
    return theta[:-1], float(theta[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _sample_texts(texts: DataFrame, max_samples: int, is_positive: bool) -> DataFrame:
    sort_key = F.xxhash64("text_hash", F.lit(is_positive))
    sampled_hashes = (
        texts.select("text_hash").distinct().orderBy(sort_key).limit(max_samples)
    )
    return sampled_hashes.withColumn("confirmed", F.lit(is_positive))


def _fetch_candidate_texts(
    candidates: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return a materialized table with one (text_hash, text) row per distinct candidate."""
    candidate_hashes = materialize(candidates.select("text_hash").distinct(), "wanted")
    matched = lookup(texts.drop("doc_id"), candidate_hashes, ["text_hash"], "inner")
    return materialize(matched.dropDuplicates(["text_hash"]), "pool")


def _estimate_toxic_prior(labelled: DataFrame, unlabelled: DataFrame) -> float:
    """Estimate the toxic fraction, scaling each class by its deduplication ratio in the sample."""
    adjusted_counts = (
        labelled.join(F.broadcast(unlabelled), "text_hash", "left")
        .groupBy("toxic")
        .agg(
            F.expr(
                "count(*) * coalesce(try_divide(count(DISTINCT family), count(family)), 1)"
            )
        )
    )
    class_sizes = dict(adjusted_counts.collect())
    return class_sizes[True] / (sum(class_sizes.values()) + 1)


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, document indices) for whole words, then for each prefix length.

    Hashes are in word order, with the lowest bit cleared to make room for ``_DENSE_FLAG``.
    """
    prefixes = words.heads
    doc_indices = arrays.group_indices(words.counts)
    yield words.hashes & ~_DENSE_FLAG, doc_indices
    for length in STEM_BYTES:
        is_long_enough = prefixes > BYTE_MASKS[length - 1]
        prefixes = prefixes[is_long_enough]
        doc_indices = doc_indices[is_long_enough]
        yield arrays.mix64(prefixes & BYTE_MASKS[length]) & ~_DENSE_FLAG, doc_indices


def _extract_features(
    texts: list[bytes], vocabulary: pd.Index | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of (features, document indices, term counts), each sorted by feature."""
    words = hash_normalized_words(texts)
    for terms, doc_indices in _hash_terms(words):
        if vocabulary is not None:
            in_vocabulary = np.flatnonzero(vocabulary.get_indexer(terms) >= 0)
            terms = terms[in_vocabulary]
            doc_indices = doc_indices[in_vocabulary]
        terms, order = arrays.sort_hashes(terms)
        doc_indices = doc_indices[order]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(terms) | arrays.run_start_mask(doc_indices)
        )
        terms, doc_indices, counts = (
            terms[run_starts],
            doc_indices[run_starts],
            np.diff(run_starts, append=len(terms)),
        )
        yield terms, doc_indices, counts
        is_dense = (counts > 1) & (
            counts >= DENSE_TERM_THRESHOLD * words.counts[doc_indices]
        )
        yield terms[is_dense] | _DENSE_FLAG, doc_indices[is_dense], counts[is_dense]


def _feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse document-feature matrix as COO (rows, columns, values), sorted by row."""
    feature_index = pd.Index(features)
    vocabulary = pd.Index(features & ~_DENSE_FLAG).unique()
    entries, row_offset = [], 0
    for text_slice in iter_text_slices(texts):
        for feature_hashes, doc_indices, counts in _extract_features(
            text_slice, vocabulary
        ):
            entries.append(
                (
                    row_offset + doc_indices,
                    feature_index.get_indexer(feature_hashes),
                    counts,
                )
            )
        row_offset += len(text_slice)
    rows, columns, counts = map(np.concatenate, zip(*entries))
    matched = np.flatnonzero(columns >= 0)
    matched = matched[np.argsort(rows[matched], kind="stable")]
    return rows[matched], columns[matched], np.log2(1 + counts[matched])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, 8 * SLICE_BYTES):
        is_positive = block["confirmed"].to_numpy()
        for feature_hashes, doc_indices, _ in _extract_features(
            sum(iter_text_slices(block["text"]), [])
        ):
            features, doc_counts = arrays.count_runs(feature_hashes)
            toxic_counts = np.bincount(
                arrays.group_indices(doc_counts), is_positive[doc_indices]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "toxic": toxic_counts,
                    "unlabelled": doc_counts - toxic_counts,
                }
            )


def _select_features(sample: DataFrame, prior: float) -> np.ndarray:
    """Return sorted features that occur mostly in toxic texts, based on rates in both samples."""
    num_toxic, num_unlabelled = sample.selectExpr(
        "count_if(confirmed)", "count_if(NOT confirmed)"
    ).first()
    expected_expr = (
        f"greatest((unlabelled + 1) * {num_toxic / num_unlabelled}D, toxic * {prior}D)"
    )
    selected = (
        sample.select("confirmed", "text")
        .mapInArrow(
            _count_document_frequencies, "feature long, toxic long, unlabelled long"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
        .selectExpr("*", f"{expected_expr} AS expected")
        .where(f"2 * toxic * {prior}D > expected")
        .selectExpr(
            "feature", "toxic * ln(toxic / expected) - toxic + expected AS evidence"
        )
        .where(F.col("evidence") >= MIN_EVIDENCE)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy().view(np.uint64))


def _build_examples(sample: DataFrame, features: np.ndarray) -> TrainingExamples:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, values = _feature_matrix(batch["text"], features)
            offsets = arrays.group_offsets(np.bincount(rows, minlength=len(batch)))
            yield (
                batch.select(["confirmed", "text_hash"])
                .append_column("columns", pa.ListArray.from_arrays(offsets, columns))
                .append_column("values", pa.ListArray.from_arrays(offsets, values))
            )

    schema = (
        "confirmed boolean, text_hash long, columns array<long>, values array<double>"
    )
    # Sort the examples so that floating-point sums are reproducible across runs.
    table = sample.mapInArrow(vectorize, schema).toArrow()
    table = table.sort_by([("confirmed", "ascending"), ("text_hash", "ascending")])
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    return TrainingExamples(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        table["confirmed"].to_numpy(),
    )
