"""A Katz backoff language model with counts and backoff weights stored in partitioned tables.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context
count. The leftover mass is distributed over the unseen successors of that context, in proportion
to the next lower-order model:

    P(w | h) = discounted(c(h, w)) / c(h)      if c(h, w) > 0
             = backoff(h) * P(w | shorter h)   otherwise

The backoff weights normalize each context's distribution to exactly one (Katz, 1987).
Out-of-vocabulary words share one token, which gets the leftover unigram mass. Nothing is pruned or
broadcast: document blocks look up their distinct n-grams in the sharded table (see ``shards``).
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import arrays, shards
from shelfrank.llm.scratch import workspace
from shelfrank.llm.words import hash_whitespace_tokens
from shelfrank.sources.files import HadoopFolder, Materializer, materialize

# Largest count that gets Good-Turing discounting; larger counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5

# Discount used when the Good-Turing estimate is invalid, e.g. in a tiny or highly duplicated corpus.
FALLBACK_DISCOUNT = 0.5

# Lower bound on the discount, so that no context assigns zero probability to a word.
MIN_DISCOUNT = 0.01

# Lookups with more blocks than this run in two waves, which halves shuffle disk usage.
ONE_WAVE_BLOCKS = 16

# Width of an n-gram key within a shard: under one false match per hundred million lookups.
_KEY_BYTES = 6

# Number of n-grams packed into one row of the stored table.
_NGRAMS_PER_ROW = 1024

# End-of-text token, also used as the context of a text's first word.
_BOUNDARY_HASH = arrays.HASH_MULTIPLIER

_NGRAM_TABLE_SCHEMA = "n int, shard int, keys binary, counts binary, backoffs binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, repeats long"


@dataclass(frozen=True)
class ModelStatistics:
    """Global model statistics needed by every task."""

    shards: int
    tokens: int
    vocabulary: int
    # Per-order discounts for counts 0, 1, ..., MAX_DISCOUNTED_COUNT + 1; larger counts use the last.
    discounts: Sequence[Sequence[float]]
    unknown_probability: float

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)


class KatzModel(NamedTuple):
    """A fitted model. Each ``table`` row holds packed n-gram keys, counts and backoff weights."""

    statistics: ModelStatistics
    table: DataFrame

    def save(self, folder: str) -> None:
        """Save to a new folder. Statistics are written last, so a partial save cannot be loaded."""
        self.table.write.parquet(f"{folder}/ngrams", partitionBy="n")
        statistics_json = json.dumps(asdict(self.statistics))
        HadoopFolder(self.table.sparkSession, folder).create_text(
            "statistics.json", statistics_json
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model written by ``save``."""
        statistics = ModelStatistics(
            **json.loads(HadoopFolder(spark, folder).read_text("statistics.json"))
        )
        return cls(
            statistics,
            spark.read.schema(_NGRAM_TABLE_SCHEMA).parquet(f"{folder}/ngrams"),
        )


def fit_katz(documents: DataFrame, order: int = 2) -> KatzModel:
    """Fit a model on all n-grams up to ``order`` in the full text of every row (doc_id, text).

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    A null text is treated as empty and yields only that token. Duplicate rows are each counted.
    Empty input produces a model with an empty vocabulary that assigns probability 1 to every text.
    Extra columns are ignored.
    """
    if order < 2:
        raise ValueError(f"the order must be at least 2, not {order}")
    block_count = shards.count_blocks(documents)
    with workspace(documents.sparkSession) as materialize_temp:
        partial_counts = documents.select("text").mapInArrow(
            partial(_count_ngrams, order=order, shard_count=block_count),
            "n int, shard int, keys binary, counts binary",
        )
        total_counts = partial_counts.groupBy("n", "shard").applyInArrow(
            _sum_counts, _NGRAM_TABLE_SCHEMA
        )
        counts = materialize(total_counts, "ngrams", partition_by="n")
        count_model = KatzModel(_compute_statistics(counts, order, block_count), counts)

        schema = "n int, shard int, keys binary, seen binary, shorter binary"
        masses = _lookup_ngrams(
            documents,
            block_count,
            count_model,
            _context_masses,
            schema,
            materialize_temp,
        )
        contexts = counts.where(F.col("n") < order).groupBy("n", "shard")
        with_backoffs = contexts.cogroup(masses.groupBy("n", "shard")).applyInArrow(
            _compute_backoff_weights, _NGRAM_TABLE_SCHEMA
        )
        highest_order = counts.where(F.col("n") == order)
        return count_model._replace(
            table=materialize(with_backoffs, "backoffs").unionByName(highest_order)
        )


def score_katz(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Score each input row, returning doc_id, n_tokens, n_known, base_score and score.

    ``score`` is the log10 probability of the full text and is always finite. ``base_score`` is the
    equivalent under a unigram model with add-one smoothing, and ``n_known`` counts in-vocabulary
    tokens. A null or empty text is scored on its end-of-text token only. Duplicate rows get
    identical results, a null doc_id is preserved, empty input produces empty output, and extra
    columns are ignored.
    """
    block_count = shards.count_blocks(documents)
    with workspace(documents.sparkSession):
        scores = _lookup_ngrams(
            documents, block_count, model, _score_texts, _SCORES_SCHEMA, materialize
        )
    return shards.expand_repeats(scores)


def good_turing_discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Compute per-count discounts, scaled so the total discounted mass equals the singleton mass."""
    frequencies = [
        count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1) * frequencies[-1] / frequencies[1]
        if frequencies[1]
        else 1.0
    )

    def compute_discount(count: int) -> float:
        if frequencies[count] and cutoff_ratio < 1:
            adjusted_count = (count + 1) * frequencies[count + 1] / frequencies[count]
            discount = (count - adjusted_count) / (1 - cutoff_ratio)
            if 0 < discount < count:
                return max(discount, MIN_DISCOUNT)
        return FALLBACK_DISCOUNT

    return 0.0, *map(compute_discount, range(1, MAX_DISCOUNTED_COUNT + 1)), MIN_DISCOUNT


class _NGrams(NamedTuple):
    """A block's distinct n-grams of one order, with their counts and backoff weights in the model.

    ``counts`` and ``backoffs`` have a trailing sentinel entry for tokens that lack enough preceding
    context to form an n-gram.
    """

    keys: np.ndarray
    counts: np.ndarray
    backoffs: np.ndarray
    ending_at: np.ndarray  # index of the n-gram ending at each token


def _ngram_keys(
    texts: pa.ChunkedArray, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray | slice]]]:
    """Return token counts per text and, per order, n-gram keys and a mask of their end tokens."""
    word_hashes, lengths = hash_whitespace_tokens(texts)
    tokens = np.insert(word_hashes, np.cumsum(lengths), _BOUNDARY_HASH)
    lengths = lengths + 1
    keys = tokens
    keys_by_order = [(tokens, slice(None))]
    for n in range(2, order + 1):
        # Each text follows the previous text's boundary token; the first wraps around to the last.
        keys = arrays.mix64(np.roll(keys, 1) * arrays.HASH_MULTIPLIER + tokens)
        end_mask = slice(None) if n == 2 else arrays.concat_ranges(0, lengths) >= n - 2
        keys_by_order.append((keys[end_mask], end_mask))
    return lengths, keys_by_order


def _pack_by_shard(
    n: int, keys: np.ndarray, shard_count: int, **values: np.ndarray
) -> pa.Table:
    """Pack sorted keys and their values into one row per non-empty shard."""
    shard_ids, sizes = shards.route_to_shards(keys, shard_count)
    return _rows(n, shard_ids, keys, sizes, **values)


def _rows(
    n: int,
    shard_ids: np.ndarray,
    keys: np.ndarray,
    sizes: np.ndarray,
    **values: np.ndarray,
) -> pa.Table:
    columns = {
        "n": np.full(len(sizes), n, np.int32),
        "shard": np.broadcast_to(np.int32(shard_ids), len(sizes)).copy(),
        "keys": shards.pack_keys(keys, sizes, _KEY_BYTES),
    }
    return pa.table(
        columns | {name: shards.pack(array, sizes) for name, array in values.items()}
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    for block in shards.rebatch(batches, shards.BLOCK_BYTES):
        for n, (keys, _) in enumerate(_ngram_keys(block["text"], order)[1], 1):
            distinct_keys, counts = arrays.count_runs(np.sort(keys))
            partial_counts = _pack_by_shard(
                n, distinct_keys, shard_count, counts=counts.astype(np.uint32)
            )
            yield from partial_counts.to_batches()


def _sum_counts(parcels: pa.Table) -> pa.Table:
    key_indices, keys = pd.factorize(shards.unpack_keys(parcels["keys"], _KEY_BYTES)[0])
    counts = np.bincount(
        key_indices, shards.unpack(parcels["counts"], np.uint32)[0]
    ).astype(np.int64)
    # Sort by count because runs of equal values compress well on disk.
    sort_order = np.argsort(
        np.minimum(counts, 2**16 - 1).astype(np.uint16), kind="stable"
    )
    sizes = np.diff(np.arange(0, len(keys), _NGRAMS_PER_ROW), append=len(keys))
    n = parcels["n"][0].as_py()
    shard = parcels["shard"][0].as_py()
    low_keys = keys[sort_order] >> np.uint64(64 - 8 * _KEY_BYTES)
    rows = _rows(n, shard, low_keys, sizes, counts=counts[sort_order])
    return rows.append_column("backoffs", pa.repeat(b"", len(rows)))


def _compute_statistics(
    table: DataFrame, order: int, shard_count: int
) -> ModelStatistics:
    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in shards.rebatch(batches, shards.BLOCK_BYTES):
            for n, order_rows in _split_by_order(rows):
                counts, _ = shards.unpack(order_rows["counts"], np.int64)
                counts, frequencies = arrays.count_runs(np.sort(counts))
                yield pa.record_batch(
                    {"n": [n] * len(counts), "count": counts, "grams": frequencies}
                )

    histogram = (
        table.select("n", "counts")
        .mapInArrow(compute_histograms, "n long, count long, grams long")
        .groupBy("n", F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 2)).alias("band"))
        .agg(
            F.sum("grams").alias("grams"),
            F.sum(F.expr("grams * count")).alias("tokens"),
        )
        .collect()
    )
    discounts = tuple(
        good_turing_discounts({row.band: row.grams for row in histogram if row.n == n})
        for n in range(1, order + 1)
    )
    unigram_bins = [row for row in histogram if row.n == 1]
    token_count = sum(row.tokens for row in unigram_bins)
    total_discount = math.fsum(
        row.grams * discounts[0][min(row.band, MAX_DISCOUNTED_COUNT + 1)]
        for row in unigram_bins
    )
    vocab_size = sum(row.grams for row in unigram_bins)
    return ModelStatistics(
        shard_count,
        token_count,
        vocab_size,
        discounts,
        total_discount / token_count if token_count else 1.0,
    )


def _split_by_order(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for n in sorted(rows["n"].unique().to_pylist()):
        yield n, rows.filter(pc.equal(rows["n"], n))


def _lookup_ngrams(
    documents: DataFrame,
    block_count: int,
    model: KatzModel,
    process_block: Callable[
        [pa.Table, np.ndarray, list[_NGrams], ModelStatistics], pa.Table
    ],
    schema: str,
    materializer: Materializer,
) -> DataFrame:
    """Apply ``process_block`` to each block, its per-text token counts and its looked-up n-grams."""
    statistics = model.statistics

    def build_requests(block: pa.Table) -> pa.Table:
        requests = pa.concat_tables(
            _pack_by_shard(n, arrays.count_runs(np.sort(keys))[0], statistics.shards)
            for n, (keys, _) in enumerate(
                _ngram_keys(block["text"], statistics.order)[1], 1
            )
        )
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def process_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        lengths, keys_by_order = _ngram_keys(block["text"], statistics.order)
        grams = []
        for n, (keys, end_mask) in enumerate(keys_by_order, 1):
            order_responses = responses.filter(pc.equal(responses["n"], n)).sort_by(
                "shard"
            )
            grams.append(
                _resolve_ngrams(keys, end_mask, lengths.sum(), order_responses)
            )
        return process_block(block, lengths, grams, statistics)

    def run_wave(documents: DataFrame) -> DataFrame:
        blocks = documents.groupBy("block")
        requests = blocks.applyInArrow(
            build_requests, "n int, shard int, keys binary, block int"
        )
        responses = (
            requests.groupBy("n", "shard")
            .cogroup(model.table.groupBy("n", "shard"))
            .applyInArrow(
                _answer, "n int, shard int, block int, counts binary, backoffs binary"
            )
        )
        cogrouped = blocks.cogroup(responses.groupBy("block"))
        return materializer(cogrouped.applyInArrow(process_responses, schema), "lookup")

    partitioned = shards.partition_into_blocks(documents, block_count)
    wave_count = 1 if block_count <= ONE_WAVE_BLOCKS else 2
    results = (
        run_wave(partitioned.where(F.col("block") % wave_count == wave))
        for wave in range(wave_count)
    )
    return reduce(DataFrame.union, results)


def _answer(questions: pa.Table, table: pa.Table) -> pa.Table:
    keys, sizes = shards.unpack_keys(questions["keys"], _KEY_BYTES)
    key_indices = pd.Index(
        shards.unpack_keys(table["keys"], _KEY_BYTES)[0]
    ).get_indexer(keys)
    counts = np.append(shards.unpack(table["counts"], np.int64)[0], 0)[key_indices]
    backoffs = shards.unpack(table["backoffs"], np.float64)[0]
    if len(backoffs):
        packed_backoffs = shards.pack(np.append(backoffs, 1.0)[key_indices], sizes)
    else:
        packed_backoffs = pa.repeat(b"", len(sizes))
    responses = questions.drop_columns("keys").append_column(
        "counts", shards.pack(counts, sizes)
    )
    return responses.append_column("backoffs", packed_backoffs)


def _resolve_ngrams(
    keys: np.ndarray,
    end_mask: np.ndarray | slice,
    token_count: int,
    responses: pa.Table,
) -> _NGrams:
    keys, sort_order = arrays.sort_hashes(keys)
    is_new_key = arrays.run_start_mask(keys)
    ngram_indices = np.empty(len(keys), np.int32)
    ngram_indices[sort_order] = np.cumsum(is_new_key, dtype=np.int32) - 1
    ending_at = np.full(token_count, -1, np.int32)
    ending_at[end_mask] = ngram_indices

    counts, sizes = shards.unpack(responses["counts"], np.int64)
    # Highest-order shards and empty shards return no backoff weights.
    weights, weight_sizes = shards.unpack(responses["backoffs"], np.float64)
    backoffs = np.ones(len(counts) + 1)
    backoffs[:-1][np.repeat(weight_sizes > 0, sizes)] = weights
    return _NGrams(keys[is_new_key], np.append(counts, 0), backoffs, ending_at)


def _token_probabilities(
    grams: list[_NGrams], statistics: ModelStatistics
) -> list[np.ndarray]:
    """Return per-token probabilities for each model order, starting with unigrams."""
    *lower_orders, current = grams
    discounts = np.array(statistics.discounts[len(lower_orders)])
    discounted = (current.counts - discounts.take(current.counts, mode="clip"))[
        current.ending_at
    ]
    if not lower_orders:
        seen_probs = discounted / max(statistics.tokens, 1)
        return [np.where(discounted > 0, seen_probs, statistics.unknown_probability)]
    lower_probs = _token_probabilities(lower_orders, statistics)
    contexts = lower_orders[-1]
    context_indices = np.roll(contexts.ending_at, 1)
    seen_probs = discounted / np.maximum(contexts.counts, 1)[context_indices]
    return [
        *lower_probs,
        np.where(
            discounted > 0,
            seen_probs,
            contexts.backoffs[context_indices] * lower_probs[-1],
        ),
    ]


def _context_masses(
    block: pa.Table,
    lengths: np.ndarray,
    grams: list[_NGrams],
    statistics: ModelStatistics,
) -> pa.Table:
    """Compute this block's contribution to the probability mass of each context's seen successors.

    The mass is computed at both the current and the next lower order. An n-gram with corpus count c
    contributes 1/c of its probability per occurrence, in whichever block it occurs.
    """
    probs_by_order = _token_probabilities(grams, statistics)
    repeats = np.repeat(block["repeats"].to_numpy(), lengths)
    partial_masses = []
    for n, (contexts, higher_order) in enumerate(zip(grams, grams[1:]), 1):
        end_mask = higher_order.ending_at >= 0
        context_indices = np.roll(contexts.ending_at, 1)[end_mask]
        weights = (
            repeats[end_mask] / higher_order.counts[higher_order.ending_at[end_mask]]
        )
        seen_mass, lower_order_mass = (
            np.bincount(
                context_indices, probs[end_mask] * weights, len(contexts.keys)
            ).astype(np.float64)
            for probs in (probs_by_order[n], probs_by_order[n - 1])
        )
        partial_masses.append(
            _pack_by_shard(
                n,
                contexts.keys,
                statistics.shards,
                seen=seen_mass,
                shorter=lower_order_mass,
            )
        )
    return pa.concat_tables(partial_masses)


def _compute_backoff_weights(contexts: pa.Table, masses: pa.Table) -> pa.Table:
    keys, sizes = shards.unpack_keys(contexts["keys"], _KEY_BYTES)
    context_indices = pd.Index(keys).get_indexer(
        shards.unpack_keys(masses["keys"], _KEY_BYTES)[0]
    )
    leftover_mass, lower_order_unseen_mass = (
        1
        - np.bincount(
            context_indices, shards.unpack(masses[name], np.float64)[0], len(keys)
        )
        for name in ("seen", "shorter")
    )
    weights = shards.pack(leftover_mass / lower_order_unseen_mass, sizes)
    return contexts.select(["n", "shard", "keys", "counts"]).append_column(
        "backoffs", weights
    )


def _score_texts(
    block: pa.Table,
    lengths: np.ndarray,
    grams: list[_NGrams],
    statistics: ModelStatistics,
) -> pa.Table:
    unigrams = grams[0]
    offsets = arrays.group_offsets(lengths)[:-1]
    smoothed_log_probs = np.log10(
        (unigrams.counts + 1) / (statistics.tokens + statistics.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (unigrams.counts > 0)[unigrams.ending_at], offsets, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                smoothed_log_probs[unigrams.ending_at], offsets
            ),
            "score": np.add.reduceat(
                np.log10(_token_probabilities(grams, statistics)[-1]), offsets
            ),
            "repeats": block["repeats"],
        }
    )
