"""Detect exact and near-duplicate benchmark passages in a corpus.

A window the length of a benchmark item slides over each text, one word at a time. Its SimHash is
looked up in a multi-index of the items of that length. Fingerprints are split into blocks, and any
two within the Hamming radius must nearly agree on one block, so the lookup misses none (Norouzi et
al., "Fast search in Hamming space with multi-index hashing", 2012). Each candidate is then verified
using the exact weighted Jaccard similarity of the word shingles. Windows with too little weight on
benchmark shingles cannot pass that check and are pruned before fingerprinting. If the benchmark
fits in one index, the corpus is not shuffled; otherwise it takes one scan per index and one join.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.columns import WORD
from shelfrank.llm.scratch import workspace
from shelfrank.llm.words import NORMALIZED_WORD, hash_normalized_words, iter_text_slices
from shelfrank.operators.skew import lookup
from shelfrank.sources.files import materialize

# A word's weight is its information content in the benchmark, in bits, capped at this value.
# At most 2,048 words can therefore have a lower weight.
MAX_WEIGHT = 12

# Capacity of one broadcast index. A larger benchmark is searched one partition at a time.
INDEX_ENTRIES = 4_000_000

# Batch sizes for window start offsets and for window fingerprints, respectively.
_WORDS_PER_SEGMENT = 2**16
_WINDOWS_PER_CHUNK = 2**12

_LEAKS_SCHEMA = "array<struct<item_id:long,start:int,end:int,similarity:double>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to an item. Defaults tolerate about one edited word in 15."""

    shingle_words: int = 3
    threshold: float = 0.6
    radius: int = 14
    blocks: int = 5
    # Shorter items are ignored because they would match unrelated text by chance.
    min_words: int = 5

    def __post_init__(self):
        if not 4 <= self.blocks <= 64 or self.min_words < self.shingle_words:
            raise ValueError(
                "it takes 4 to 64 blocks, and items at least as long as a shingle"
            )

    def block_layout(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each block's bit offset, bit mask and the bit flips it must tolerate."""
        for block in range(self.blocks):
            low = 64 * block // self.blocks
            high = 64 * (block + 1) // self.blocks
            values = np.arange(2 ** (high - low))
            flips = values[np.bitwise_count(values) <= self.radius // self.blocks]
            yield low, len(values) - 1, flips


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` column with each matched item's id, span and similarity, sorted by item_id.

    ``benchmark`` has columns (item_id, text). Words are case-insensitive runs of letters and
    digits. Spans are zero-based, end-exclusive code point offsets. If several windows match an
    item, the most similar is reported, with ties broken by earliest position. A text shorter than
    an item is treated as a single window. Items with identical text are all reported.

    Null or empty texts, null or empty items and an empty benchmark produce no leaks. Each row is
    searched in full and independently, so duplicate rows get identical results and empty input
    yields empty output. An existing ``leaks`` column is replaced; all other columns are preserved.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), _word_hashes("text").alias("words")
    )
    items = materialize(
        items.where(F.size("words") >= config.min_words).distinct(), "items"
    )
    item_count, word_count = items.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("words")))
    ).first()
    weights = _WordWeights(items, word_count)

    entry_count = word_count + item_count * sum(
        len(flips) for *_, flips in config.block_layout()
    )
    num_partitions = math.ceil(entry_count / INDEX_ENTRIES)

    def search_partition(partition_id: int) -> Column:
        partition_items = items.where(
            F.pmod(F.xxhash64("item_id", "words"), num_partitions) == partition_id
        ).toArrow()
        return _apply_search_udf(ItemIndex(partition_items, weights, config), "text")

    if num_partitions > 1:
        return _run_searches_sequentially(
            documents, map(search_partition, range(num_partitions))
        )
    leaks = (
        F.sort_array(search_partition(0))
        if num_partitions
        else F.array().cast(_LEAKS_SCHEMA)
    )
    return documents.withColumn("leaks", leaks)


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving all input columns."""
    wrapped_df = documents.select(F.struct("*").alias("row"), "text")
    return (
        find_leaks(wrapped_df, benchmark, config)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def add_long_line_items(benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Add each line of at least ``min_words`` words as a separate item with the same item_id.

    This allows an item to be detected even if a document contains only some of its lines.
    """
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    long_lines = lines.where(F.regexp_count("text", F.lit(WORD)) >= min_words)
    return benchmark.select("item_id", "text").union(long_lines)


def simhashes(
    words: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each word range: the weighted bitwise majority of its word hashes."""
    start_counts = np.bincount(starts, minlength=len(words) + 1)
    covered = np.flatnonzero(
        np.cumsum(start_counts - np.bincount(ends, minlength=len(words) + 1))
    )
    bits = np.unpackbits(words[covered].view(np.uint8).reshape(-1, 8), axis=1).view(
        np.int8
    )
    prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
    np.cumsum((2 * bits - 1) * weights[covered, None], axis=0, out=prefix_sums[1:])
    start_idx = np.searchsorted(covered, starts)
    end_idx = start_idx + (ends - starts)
    fingerprints = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _WINDOWS_PER_CHUNK):
        chunk = slice(offset, offset + _WINDOWS_PER_CHUNK)
        fingerprints[chunk] = np.packbits(
            prefix_sums[end_idx[chunk]] > prefix_sums[start_idx[chunk]]
        ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index for finding all fingerprints within a Hamming radius, keyed by item length."""

    def __init__(
        self, fingerprints: np.ndarray, lengths: np.ndarray, config: MatchConfig
    ):
        self._prints = fingerprints
        self._radius = config.radius
        self._layout = list(config.block_layout())
        key_variants = [
            keys[:, None] ^ flips
            for keys, flips in self._block_keys(fingerprints, lengths)
        ]
        keys = np.concatenate(key_variants, axis=1)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._entries = (order // keys.shape[1]).astype(np.int32)

    def near(
        self, fingerprints: np.ndarray, lengths: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return (query index, entry index) pairs for fingerprints within the Hamming radius."""
        pairs = set()
        for keys, _ in self._block_keys(fingerprints, lengths):
            starts = self._keys.searchsorted(keys)
            counts = self._keys.searchsorted(keys, "right") - starts
            query_idx = arrays.group_indices(counts)
            entry_idx = self._entries[arrays.concat_ranges(starts, counts)]
            is_near = (
                np.bitwise_count(fingerprints[query_idx] ^ self._prints[entry_idx])
                <= self._radius
            )
            pairs.update(zip(query_idx[is_near].tolist(), entry_idx[is_near].tolist()))
        return pairs

    def _block_keys(
        self, fingerprints: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for bit_offset, mask, flips in self._layout:
            yield lengths << 22 | bit_offset << 16 | fingerprints.view(
                np.int64
            ) >> bit_offset & mask, flips


class _WordWeights:
    """Word weight lookup built from the counts of frequent benchmark words."""

    def __init__(self, items: DataFrame, word_count: int):
        counts = items.select(F.explode("words").alias("word")).groupBy("word").count()
        frequent = counts.where(
            F.col("count") * 2 ** (MAX_WEIGHT - 1) >= word_count
        ).toArrow()
        self._words = pd.Index(frequent["word"].to_numpy())
        # The last entry is the default for all other words, which are assigned a count of 1.
        probabilities = np.append(frequent["count"].to_numpy(), 1) / max(word_count, 1)
        self._weights = np.clip(np.ceil(-np.log2(probabilities)), 1, MAX_WEIGHT).astype(
            np.int32
        )

    def of(self, words: np.ndarray) -> np.ndarray:
        return self._weights[self._words.get_indexer(words.view(np.int64))]


class _Passages:
    """Concatenated texts, represented as weighted word and shingle hashes."""

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, weights: _WordWeights, width: int
    ):
        self.words = words
        self.counts = counts
        self.width = width
        self.offsets = arrays.group_offsets(counts)
        self.weights = weights.of(words)
        self.shingles = arrays.rolling_hash(words, width)
        prefix_sums = arrays.group_offsets(self.weights)
        self.shingle_weights = prefix_sums[width:] - prefix_sums[: len(self.shingles)]

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each shingle within a word range."""
        shingle_slice = slice(start, end - self.width + 1)
        bag = Counter()
        for shingle, weight in zip(
            self.shingles[shingle_slice].tolist(),
            self.shingle_weights[shingle_slice].tolist(),
        ):
            bag[shingle] += weight
        return bag


class ItemIndex:
    """Search index for finding benchmark items (item_id, words) in texts."""

    def __init__(self, items: pa.Table, weights: _WordWeights, config: MatchConfig):
        self._weights, self._matching = weights, config
        self._ids = items["item_id"].to_pylist()
        word_lists = items["words"].combine_chunks()
        words = word_lists.flatten().to_numpy().view(np.uint64)
        lengths = word_lists.value_lengths().to_numpy().astype(np.int64)
        passages = self._items = _Passages(
            words, lengths, weights, config.shingle_words
        )
        valid_shingle_idx = arrays.concat_ranges(
            passages.offsets[:-1], lengths - passages.width + 1
        )
        self._shingles = pd.Index(passages.shingles[valid_shingle_idx]).unique()
        self._lengths = sorted(set(lengths.tolist()))
        fingerprints = simhashes(
            words, passages.weights, passages.offsets[:-1], passages.offsets[1:]
        )
        self._prints = HammingIndex(fingerprints, lengths, config)

    def search(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the leaks in each text as (item_id, start, end, similarity) tuples."""
        words = hash_normalized_words(texts)
        corpus = _Passages(words.hashes, words.counts, self._weights, self._items.width)
        best_matches: dict[int, dict[int, tuple]] = {}
        for start, end, item_idx in self._candidates(corpus):
            window_bag = corpus.bag(start, end)
            item_bag = self._items.bag(*self._items.offsets[item_idx : item_idx + 2])
            overlap = (window_bag & item_bag).total()
            similarity = overlap / (window_bag.total() + item_bag.total() - overlap)
            if similarity >= self._matching.threshold:
                text_idx = int(corpus.offsets.searchsorted(start, "right")) - 1
                match = (
                    -similarity,
                    start - corpus.offsets[text_idx],
                    end - corpus.offsets[text_idx],
                )
                matches = best_matches.setdefault(text_idx, {})
                matches[item_idx] = min(match, matches.get(item_idx, match))

        leaks = [[] for _ in texts]
        for text_idx, matches in best_matches.items():
            tokens = list(
                NORMALIZED_WORD.finditer(texts[text_idx].decode(errors="replace"))
            )
            leaks[text_idx] = [
                (
                    self._ids[item_idx],
                    tokens[first_word].start(),
                    tokens[end - 1].end(),
                    -neg_similarity,
                )
                for item_idx, (neg_similarity, first_word, end) in matches.items()
            ]
        return leaks

    def _candidates(self, corpus: _Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, item index) for each window within the Hamming radius of an item."""
        for starts, ends, lengths in self._windows(corpus):
            low, high = starts.min(), ends.max()
            fingerprints = simhashes(
                corpus.words[low:high],
                corpus.weights[low:high],
                starts - low,
                ends - low,
            )
            for offset in range(0, len(starts), _WINDOWS_PER_CHUNK):
                chunk = slice(offset, offset + _WINDOWS_PER_CHUNK)
                for window_idx, item_idx in self._prints.near(
                    fingerprints[chunk], lengths[chunk]
                ):
                    yield int(starts[offset + window_idx]), int(
                        ends[offset + window_idx]
                    ), item_idx

    def _windows(
        self, corpus: _Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (starts, ends, item lengths) for windows that could meet the threshold.

        The fraction of a window's weight on benchmark shingles is an upper bound on its similarity.
        Checking that bound against the threshold takes a single comparison of prefix sums.
        """
        in_benchmark = self._shingles.get_indexer(corpus.shingles) >= 0
        scaled_threshold = math.floor(1024 * self._matching.threshold)
        margin_sums = arrays.group_offsets(
            corpus.shingle_weights * (1024 * in_benchmark - scaled_threshold)
        )
        shingle_overlap = corpus.width - 1

        text_idx = np.flatnonzero(corpus.counts > shingle_overlap)
        text_starts = corpus.offsets[text_idx]
        text_ends = corpus.offsets[text_idx + 1]
        text_meets_bound = (
            margin_sums[text_ends - shingle_overlap] >= margin_sums[text_starts]
        )
        batch, batch_size = [], 0
        for length in self._lengths:
            shingle_count = length - shingle_overlap
            window_starts = np.flatnonzero(
                margin_sums[shingle_count:]
                >= margin_sums[: max(len(margin_sums) - shingle_count, 0)]
            )
            end_limits = corpus.offsets[
                corpus.offsets.searchsorted(window_starts, "right")
            ]
            window_starts = window_starts[window_starts + length <= end_limits]
            short_mask = text_meets_bound & (text_ends - text_starts < length)
            batch.append(
                (
                    text_starts[short_mask],
                    text_ends[short_mask],
                    np.full(short_mask.sum(), length),
                )
            )
            batch_size += short_mask.sum()
            for offset in range(0, len(window_starts), _WORDS_PER_SEGMENT):
                starts = window_starts[offset : offset + _WORDS_PER_SEGMENT]
                batch.append((starts, starts + length, np.full(len(starts), length)))
                batch_size += len(starts)
                if batch_size >= _WORDS_PER_SEGMENT:
                    yield tuple(map(np.concatenate, zip(*batch)))
                    batch, batch_size = [], 0
        if batch_size:
            yield tuple(map(np.concatenate, zip(*batch)))


def _run_searches_sequentially(
    documents: DataFrame, search_exprs: Iterable[Column]
) -> DataFrame:
    """Run one search at a time, materializing only its matches to avoid copying the corpus."""
    digest = F.sha2("text", 256).alias("digest")
    with workspace(documents.sparkSession) as stash:
        match_dfs = (
            stash(documents.select(digest, F.explode(expr)), "finds")
            for expr in search_exprs
        )
        by_digest = (
            reduce(DataFrame.union, match_dfs).toDF("digest", "leak").groupBy("digest")
        )
        leaks_df = materialize(
            by_digest.agg(F.collect_set("leak").alias("leaks")), "leaks"
        )
    joined_df = lookup(
        documents.select(digest, F.struct("*").alias("row")), leaks_df, ["digest"]
    )
    row_with_leaks = F.col("row").withField(
        "leaks", F.sort_array(F.coalesce("leaks", F.array()))
    )
    return joined_df.select(row_with_leaks.alias("row")).select("row.*")


def _word_hashes(text: str) -> Column:
    @F.arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        hashes, _, counts = hash_normalized_words(sum(iter_text_slices(texts), []))
        return pa.ListArray.from_arrays(
            arrays.group_offsets(counts), hashes.view(np.int64)
        )

    return hash_words(text)


def _apply_search_udf(index: ItemIndex, text: str) -> Column:
    """Search a text column. Spark broadcasts the index and its class code in the UDF closure."""

    @F.arrow_udf(_LEAKS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        leaks = [
            matches
            for batch in iter_text_slices(texts)
            for matches in index.search(batch)
        ]
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    return search(text)
