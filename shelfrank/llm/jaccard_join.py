"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filter: compute each shingle's document frequency. Two similar sets must share one of
   their rarest shingles, and most documents have enough unique shingles to be pruned here.
2. Blocking: bucket the rest by rare shingle and size band, in bounded-size tiles (see ``tiles``).
3. Bitmap filter: within a tile, the Hamming distance between two hashed bitmaps gives an upper
   bound on the overlap (Sandes et al., "Bitmap filter", 2020). Only pairs that pass are verified
   by intersecting their sorted arrays.

No step introduces false negatives, barring 64-bit hash collisions.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, shards
from shelfrank.llm.scratch import workspace
from shelfrank.llm.tiles import Prefilter, link_buckets, list_links
from shelfrank.llm.union_find import UnionFind
from shelfrank.llm.words import hash_whitespace_tokens
from shelfrank.operators.skew import lookup
from shelfrank.sources.files import Materializer, materialize

# Number of sets on each side of a tile.
SIDE_SETS = 64

# Width of a shingle key within a shard. A collision only overestimates a shingle's frequency.
_KEY_BYTES = 4

_PROFILE_FIELDS = {
    "doc_id": ("long", pa.int64()),
    "repeats": ("long", pa.int64()),
    "id": ("long", pa.int64()),  # hash of the shingle set, equal for identical sets
    "n_shingles": ("long", pa.int64()),
    # The remaining fields are null if the set has too many unique shingles to match any other.
    "shared": (
        "long",
        pa.int64(),
    ),  # number of shingles that also occur in other documents
    "shingles": ("binary", pa.binary()),  # the shared shingles, sorted
    "bitmap": ("binary", pa.binary()),  # bitmap signature of the shared shingles
    "rarest": (
        "array<long>",
        pa.list_(pa.int64()),
    ),  # prefix: a similar set must contain one of these
}


class SimilarityJoinResult(NamedTuple):
    """All matches in a corpus. Texts with identical sets are represented by their minimum doc_id."""

    # One row per input row: doc_id, representative_id and n_links (number of other matching rows).
    documents: DataFrame
    # One row per similar pair of distinct sets: representative_id, other_id and similarity.
    pairs: DataFrame


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns doc_id, n_shingles and component_id (the component's minimum doc_id) for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if it is shorter. Two
    texts match if their Jaccard similarity is at least ``threshold``. The comparison uses exact
    arithmetic, so a pair exactly at the threshold matches.

    A null or blank text has an empty set and matches nothing. Rows with the same doc_id are each
    compared by their own text, and null doc_ids are ignored when taking the minimum. Empty input
    gives empty output, and columns other than doc_id and text are ignored.
    """
    ratio = _to_fraction(threshold)
    with workspace(documents.sparkSession) as checkpoint:
        profiles, sets, members = _prepare_join_inputs(
            documents, shingle_words, ratio, checkpoint
        )
        union_pairs = partial(_union_similar_pairs, ratio=ratio)
        roots = link_buckets(
            members, sets, union_pairs, SIDE_SETS, checkpoint, _build_prefilter(ratio)
        )
        assignments = lookup(profiles, roots, ["id"]).selectExpr(
            "doc_id", "repeats", "n_shingles", "coalesce(root, id) AS component"
        )
        min_doc_ids = assignments.groupBy("component").agg(
            F.min("doc_id").alias("least")
        )
        clusters = lookup(assignments, min_doc_ids, ["component"]).selectExpr(
            "doc_id",
            "repeats",
            "n_shingles",
            "if(n_shingles > 0, least, doc_id) AS component_id",
        )
        return shards.expand_repeats(materialize(clusters, "classes"))


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarityJoinResult:
    """Find all similar pairs, handling texts and edge cases as ``cluster_near_duplicates`` does.

    Exact duplicates are only counted, but n distinct near-duplicates can produce O(n^2) pairs. To
    group documents, use ``cluster_near_duplicates``, which does linear work on such a cluster.
    """
    ratio = _to_fraction(threshold)
    with workspace(documents.sparkSession) as checkpoint:
        profiles, sets, members = _prepare_join_inputs(
            documents, shingle_words, ratio, checkpoint
        )
        verify = partial(_verify_pairs, ratio=ratio)
        edges = checkpoint(
            list_links(
                members, sets, verify, SIDE_SETS, checkpoint, _build_prefilter(ratio)
            ),
            "links",
        )
        stats_expr = "struct(min(doc_id) AS least, sum(repeats) AS rows, max(n_shingles) AS size)"
        by_set = profiles.filter("n_shingles > 0").groupBy("id")
        set_stats = checkpoint(by_set.agg(F.expr(stats_expr).alias("one")), "copies")

        symmetric_edges = edges.union(edges.select("other_id", "id", "overlap"))
        neighbors = lookup(
            symmetric_edges, set_stats.toDF("other_id", "other"), ["other_id"]
        )
        pairs = lookup(neighbors.filter("id < other_id"), set_stats, ["id"]).selectExpr(
            "least(one.least, other.least) AS representative_id",
            "if(representative_id = one.least, other.least, one.least) AS other_id",
            "overlap / (one.size + other.size - overlap) AS similarity",
        )
        neighbor_counts = neighbors.groupBy("id").agg(F.sum("other.rows").alias("near"))
        match_counts = lookup(
            profiles, set_stats.join(neighbor_counts, "id", "left"), ["id"]
        ).selectExpr(
            "doc_id",
            "repeats",
            "coalesce(one.least, doc_id) AS representative_id",
            "coalesce(one.rows - 1, 0) + coalesce(near, 0) AS n_links",
        )
        match_counts = shards.expand_repeats(materialize(match_counts, "link-counts"))
        return SimilarityJoinResult(match_counts, materialize(pairs, "pairs"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum doc_id in each cluster, preserving all columns.

    Filtering is by doc_id, so rows that share one are kept or dropped together. Rows with a null
    doc_id are always kept.
    """
    clusters = cluster_near_duplicates(documents, shingle_words, threshold)
    duplicates = clusters.filter("doc_id != component_id").select("doc_id")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not at {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def _prepare_join_inputs(
    documents: DataFrame, shingle_words: int, ratio: Fraction, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the profiles of all rows, the distinct candidate sets and their bucket assignments."""
    profiles = checkpoint(_build_profiles(documents, shingle_words, ratio), "profiles")
    candidates = profiles.filter("shared IS NOT NULL").drop("doc_id", "repeats")
    sets = checkpoint(candidates.dropDuplicates(["id"]), "sets")
    return profiles, sets.drop("rarest"), _size_banded_buckets(sets, ratio)


def _build_profiles(
    documents: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Look up corpus-wide shingle frequencies for each block and build its document profiles."""
    num_blocks = shards.count_blocks(documents)
    blocks = shards.partition_into_blocks(documents, num_blocks).groupBy("block")

    def build_requests(block: pa.Table) -> pa.Table:
        keys, doc_counts = arrays.count_runs(
            _shingle_sets(block["text"], shingle_words)[0]
        )
        shard_ids, sizes = shards.route_to_shards(keys, num_blocks)
        return pa.table(
            {
                "shard": shard_ids,
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "keys": shards.pack_keys(keys, sizes, _KEY_BYTES),
                "holders": shards.pack(
                    np.minimum(doc_counts, 2**16 - 1).astype(np.uint16), sizes
                ),
            }
        )

    def profile_documents(block: pa.Table, responses: pa.Table) -> pa.Table:
        log_freqs, _ = shards.unpack(responses.sort_by("shard")["levels"], np.uint8)
        return _profile_block(block, log_freqs, shingle_words, ratio)

    requests = blocks.applyInArrow(
        build_requests, "shard int, block int, keys binary, holders binary"
    )
    by_shard = requests.groupBy("shard")
    responses = by_shard.applyInArrow(_answer, "shard int, block int, levels binary")
    schema = ", ".join(
        f"{name} {dtype}" for name, (dtype, _) in _PROFILE_FIELDS.items()
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        profile_documents, schema
    )


def _shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle hash, document index) pairs as parallel arrays, sorted by shingle."""
    tokens, counts = hash_whitespace_tokens(texts)
    padding = np.where(counts > 0, np.maximum(shingle_words - counts, 0), 0)
    tokens = np.insert(tokens, np.repeat(np.cumsum(counts), padding), 0)
    counts = counts + padding
    window_counts = np.maximum(counts - shingle_words + 1, 0)
    window_starts = arrays.concat_ranges(
        arrays.group_offsets(counts)[:-1], window_counts
    )
    shingles, order = arrays.sort_hashes(
        arrays.mix64(arrays.rolling_hash(tokens, shingle_words)[window_starts])
    )
    doc_indices = arrays.group_indices(window_counts)[order]
    is_distinct = arrays.run_start_mask(shingles) | arrays.run_start_mask(doc_indices)
    return shingles[is_distinct], doc_indices[is_distinct]


def _answer(questions: pa.Table) -> pa.Table:
    """Return each requested shingle's log-scaled document frequency, where 0 means one document."""
    keys, sizes = shards.unpack_keys(questions["keys"], _KEY_BYTES)
    doc_counts, _ = shards.unpack(questions["holders"], np.uint16)
    keys, order = arrays.sort_hashes(keys)
    key_ids = np.cumsum(arrays.run_start_mask(keys)) - 1
    log_freqs = np.empty(len(keys), np.uint8)
    log_freqs[order] = (4 * np.log2(np.bincount(key_ids, doc_counts[order]))).astype(
        np.uint8
    )[key_ids]
    return questions.select(["shard", "block"]).append_column(
        "levels", shards.pack(log_freqs, sizes)
    )


def _profile_block(
    block: pa.Table, log_freqs: np.ndarray, shingle_words: int, ratio: Fraction
) -> pa.Table:
    shingles, doc_indices = _shingle_sets(block["text"], shingle_words)
    log_freqs = log_freqs[np.cumsum(arrays.run_start_mask(shingles)) - 1]
    sizes = np.bincount(doc_indices, minlength=len(block))
    set_ids = np.zeros(len(block), np.uint64)
    np.add.at(set_ids, doc_indices, shingles)

    shared_indices = np.flatnonzero(log_freqs)
    shared_counts = np.bincount(doc_indices[shared_indices], minlength=len(block))
    min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
    is_candidate = (shared_counts >= min_overlap) & (sizes > 0)
    candidate_indices = shared_indices[is_candidate[doc_indices[shared_indices]]]
    sort_keys = doc_indices[candidate_indices].astype(np.min_scalar_type(len(block)))
    candidate_indices = candidate_indices[np.argsort(sort_keys, kind="stable")]
    offsets = arrays.group_offsets(shared_counts * is_candidate)

    candidate_fields = [(None, None, None, None)] * len(block)
    for row in np.flatnonzero(is_candidate):
        indices = candidate_indices[offsets[row] : offsets[row + 1]]
        prefix = indices[
            np.argsort(log_freqs[indices], kind="stable")[
                : len(indices) - min_overlap[row] + 1
            ]
        ]
        hashes = shingles[indices]
        candidate_fields[row] = (
            len(indices),
            hashes.tobytes(),
            _bitmap(hashes),
            shingles[prefix].view(np.int64),
        )
    columns = [
        block["doc_id"],
        block["repeats"],
        set_ids.view(np.int64),
        sizes,
        *zip(*candidate_fields),
    ]
    return pa.table(
        columns,
        schema=pa.schema((name, dtype) for name, (_, dtype) in _PROFILE_FIELDS.items()),
    )


def _bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap of the shingles. Its power-of-two width allows folding to smaller widths."""
    num_bits = max(64, 2 << len(shingles).bit_length())
    flip_counts = np.bincount(
        (shingles & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def _size_banded_buckets(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Bucket each set by its prefix shingles, in both its own size band and the one below.

    Bands are wide enough that similar sets fall in the same or adjacent bands. A pair is compared
    in the band of the smaller set (the ``host``), which is guaranteed to share a shingle from an
    even shorter indexing prefix (Xiao et al., PPJoin, 2008).
    """
    numer, denom = ratio.as_integer_ratio()
    min_overlap_expr = (
        f"({2 * numer} * n_shingles + {numer + denom - 1}) div {numer + denom}"
    )
    band_expr = f"floor(log({1.001 / ratio}, n_shingles))"
    return (
        sets.selectExpr(
            "id", "n_shingles", "shared", "posexplode(rarest) AS (rank, shingle)"
        )
        .selectExpr("*", "explode(array(0, 1)) AS below")
        .selectExpr(
            f"xxhash64(shingle, {band_expr} - below) AS bucket",
            "id",
            f"below = 0 AND rank <= shared - {min_overlap_expr} AS host",
            "8 * shared AS bytes",
            "n_shingles - shared AS oddness",
        )
    )


def _candidate_pairs(
    rows: list[Any], ratio: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Return index pairs passing the bitmap filter, likeliest first, with their required overlap."""
    width = min(len(row.bitmap) for row in rows) // 8
    reshaped = (np.frombuffer(row.bitmap, np.uint64).reshape(-1, width) for row in rows)
    bitmaps = np.array([np.bitwise_xor.reduce(chunks) for chunks in reshaped])
    sizes, shared, component, is_host = np.array(
        [(row.n_shingles, row.shared, row.component, row.host) for row in rows]
    ).T
    hamming = np.array(
        [np.bitwise_count(bitmaps ^ bitmap).sum(1, np.int64) for bitmap in bitmaps]
    )
    max_overlap = np.minimum(
        (shared[:, None] + shared - hamming) // 2, np.minimum.outer(shared, shared)
    )
    numer, denom = ratio.as_integer_ratio()
    min_overlap = -(-(sizes[:, None] + sizes) * numer // (numer + denom))
    is_eligible = (component[:, None] < component) & (is_host[:, None] + is_host > 0)
    left, right = np.nonzero(is_eligible & (max_overlap >= min_overlap))
    order = np.argsort((min_overlap - max_overlap)[left, right], kind="stable")
    left, right = left[order], right[order]
    return zip(left.tolist(), right.tolist(), min_overlap[left, right].tolist())


def _build_prefilter(ratio: Fraction) -> Prefilter:
    def filter_candidates(rows: list[Any]) -> list[Any]:
        candidate_indices = {
            i for *pair, _ in _candidate_pairs(rows, ratio) for i in pair
        }
        return [rows[i] for i in candidate_indices]

    return ["n_shingles", "shared", "bitmap"], filter_candidates


def _intersection_size(left: Any, right: Any) -> int:
    """Return the intersection size of two rows' sorted shingle arrays."""
    left_hashes = np.frombuffer(left.shingles, np.uint64)
    right_hashes = np.frombuffer(right.shingles, np.uint64)
    return np.count_nonzero(
        left_hashes.take(left_hashes.searchsorted(right_hashes), mode="clip")
        == right_hashes
    )


def _union_similar_pairs(rows: list[Any], forest: UnionFind, ratio: Fraction) -> None:
    for left, right, min_overlap in _candidate_pairs(rows, ratio):
        components = rows[left].component, rows[right].component
        if (
            forest.apart(*components)
            and _intersection_size(rows[left], rows[right]) >= min_overlap
        ):
            forest.unite(*components)


def _verify_pairs(rows: list[Any], ratio: Fraction) -> Iterator[tuple[int, int, int]]:
    for left, right, min_overlap in _candidate_pairs(rows, ratio):
        if (overlap := _intersection_size(rows[left], rows[right])) >= min_overlap:
            yield rows[left].id, rows[right].id, overlap
