"""Removing lines that occur elsewhere in the corpus, exactly or nearly.

Every line gets a MinHash signature of its character shingles, cut into enough bands that a pair at
the threshold shares one almost surely. Lines with a common band have their exact Jaccard similarity
checked in tiles, the links are joined by a distributed union-find, and of each component the first
line of the corpus stays. Only lines that have a candidate travel as text.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import combinations
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, shards
from shelfrank.llm.scratch import limit_write_tasks, workspace
from shelfrank.llm.tiles import Linker, link_buckets
from shelfrank.llm.union_find import UnionFind
from shelfrank.llm.words import iter_text_slices
from shelfrank.sources.files import Materializer, materialize

# Band keys that a task sorts at once, on either side of their shuffle.
KEYS_AT_ONCE = 2**20

# Bytes by which a shard tells band keys apart. A clash only costs a comparison.
_KEY_BYTES = 5

# Lines on each side of a tile. All their pairs are compared by one matrix product.
SIDE_LINES = 256

# What a shingle takes while it is compared, and the most cells of a matrix of lines by shingles.
_SHINGLE_BYTES = 60
_MATRIX_CELLS = 2**22

# Up to this many characters times lines, plain sets compare a tile faster than a matrix does.
_SMALL_TILE = 2_000

_EMPTY_BIN = np.uint32(2**32 - 1)


def dedup_lines(
    documents: DataFrame,
    shingle_chars: int = 7,
    threshold: float = 0.8,
    band_rows: int = 6,
    recall: float = 0.998,
) -> DataFrame:
    """Every input row with the surplus lines cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Lines end at line feeds and are compared without the white space around them and with A-Z
    lower-cased. One shorter than a shingle is a single shingle. Two lines are linked if their
    Jaccard similarity is at least ``threshold``; the bands find a pair right at the threshold with
    the chance ``recall``, and equal lines always. Of a component, the line with the least doc_id
    (null last) and then the least position stays, even if its twin is in the same document.

    Blank lines always stay. A null text stays null and has no lines; a text that loses all lines
    becomes empty. Rows equal in doc_id and text are one document and get the same result. No rows
    give no rows. Columns ``n_lines`` and ``n_removed`` are replaced and all others stay.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**band_rows)))
    texts = documents.select(
        _row_key().alias("row_key"), F.col("doc_id").cast("long"), "text"
    )
    with workspace(documents.sparkSession) as stash:
        signed = texts.mapInArrow(
            partial(
                _sign_lines,
                shingle_chars=shingle_chars,
                bands=bands,
                band_rows=band_rows,
            ),
            "row_key long, doc_id long, line_no int, id long, bands binary",
        )
        lines = stash(signed, "lines")
        cores = documents.sparkSession.sparkContext.defaultParallelism
        tasks = max(math.ceil(lines.count() * bands / KEYS_AT_ONCE), cores)
        stash = limit_write_tasks(stash, tasks)
        buckets = stash(_find_shared_buckets(lines, bands, tasks), "bands")
        firsts = stash(_find_first_occurrences(lines, buckets), "first-lines")
        ratio = Fraction(threshold).limit_denominator(10_000)
        link = partial(_union_similar_lines, shingle_chars=shingle_chars, ratio=ratio)
        leading = _first_position_per_component(
            texts, buckets, firsts.filter("has_candidate"), link, stash
        )
        unrivalled = firsts.filter("NOT has_candidate").select("place")
        winners = unrivalled.union(leading).select("place.row_key", "place.line_no")
        staying = winners.union(lines.filter("id IS NULL").select("row_key", "line_no"))
        kept = staying.groupBy("row_key").agg(
            F.sort_array(F.collect_set("line_no")).alias("kept")
        )
        return _rebuild_documents(
            documents, materialize(kept.coalesce(tasks), "kept-lines")
        )


class MinHasher:
    """One-permutation MinHash: a shingle's hash picks a bin, and each bin keeps its least hash.

    An empty bin borrows from the first filled one in a random order of its own (Shrivastava,
    "Optimal densification", 2017), so short lines are found as surely as long ones.
    """

    def __init__(self, shingle_chars: int, bins: int):
        self._width, self._bins = shingle_chars, bins
        turns = arrays.mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
            bins, bins
        )
        np.fill_diagonal(turns, 0)
        self._lenders = np.argsort(turns, axis=0)
        # For each eight bins and each way to fill them, their first turn in every order.
        ranks = np.pad(np.argsort(self._lenders, axis=0), [(0, -bins % 8), (0, 0)])
        is_filled = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8, 1)
        eights = ranks.astype(np.min_scalar_type(bins)).reshape(-1, 8, bins)
        self._first_turns = [
            np.where(is_filled, own, bins - 1).min(axis=1) for own in eights
        ]

    def signatures(self, lines: list[str]) -> np.ndarray:
        """A row of bins for each line, none of which may be shorter than a shingle."""
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        hashes = arrays.rolling_hash(_code_points(lines), self._width)
        # The multipliers of the MurmurHash3 finaliser.
        for multiplier in (0x85EBCA6B, 0xC2B2AE35):
            hashes ^= hashes >> 15
            hashes *= np.uint32(multiplier)
        first_cells = np.arange(len(lines)) * self._bins
        cells = np.repeat(first_cells, lengths)[: len(hashes)]
        cells += (hashes >> 16) * np.uint32(self._bins) >> 16
        across_lines = np.cumsum(lengths)[:-1, None] - np.arange(1, self._width)
        hashes[across_lines] = _EMPTY_BIN
        least = np.full((len(lines), self._bins), _EMPTY_BIN)
        np.minimum.at(least.reshape(-1), cells, hashes)

        fillings = np.packbits(least != _EMPTY_BIN, axis=1).T
        turns = (
            table.take(own, axis=0) for table, own in zip(self._first_turns, fillings)
        )
        lenders = np.take_along_axis(self._lenders, reduce(np.minimum, turns), axis=0)
        return least.take(first_cells[:, None] + lenders)


def _code_points(lines: list[str]) -> np.ndarray:
    return np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _decode_and_pad(line: bytes, shingle_chars: int) -> str:
    return line.decode(errors="replace").ljust(shingle_chars, "\n")


def _sign_lines(
    batches: Iterator[pa.RecordBatch], shingle_chars: int, bands: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    """A row per line with the hash of its content, null if it is blank, and its band keys."""
    hasher = MinHasher(shingle_chars, bands * band_rows)
    for batch in batches:
        done = 0
        for texts in iter_text_slices(batch["text"]):
            split = [text.lower().split(b"\n") for text in texts]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            lines = [line.strip() for text in split for line in text]
            ids = np.fromiter(
                map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)
            )
            has_content = np.fromiter(map(bool, lines), bool, len(lines))

            contents = [_decode_and_pad(line, shingle_chars) for line in lines if line]
            least = hasher.signatures(contents)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(contents), 1))
            for row in np.split(least, band_rows, axis=1):
                keys *= arrays.HASH_MULTIPLIER
                keys += row

            rows = batch.select(["row_key", "doc_id"]).take(
                done + arrays.group_indices(counts)
            )
            done += len(texts)
            yield (
                rows.append_column(
                    "line_no", pa.array(arrays.concat_ranges(0, counts), pa.int32())
                )
                .append_column("id", pa.array(ids.view(np.int64), mask=~has_content))
                .append_column(
                    "bands",
                    shards.pack(arrays.mix64(keys.ravel()), has_content * bands),
                )
            )


def _find_shared_buckets(lines: DataFrame, bands: int, shard_count: int) -> DataFrame:
    """The pairs (bucket, id) of all band keys that different lines have in common."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gathered in shards.rebatch(batches, 8 * KEYS_AT_ONCE):
            yield from _emit_postings(gathered, bands, shard_count)

    postings = (
        lines.filter("id IS NOT NULL")
        .select("id", "bands")
        .mapInArrow(send, "group long, keys binary, ids binary")
    )
    return (
        postings.groupBy("group")
        .applyInArrow(_find_collisions, "bucket long, id long")
        .distinct()
    )


def _emit_postings(
    lines: pa.Table, bands: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Send each key to its shard with one witness, and keep the keys that collide here together.

    So a key that a third of all lines have never gathers them in one task. A row's ``group`` is its
    shard, or negative for the one row of colliding keys, which are named as their shards name them.
    """
    ids, firsts = np.unique(lines["id"].to_numpy(), return_index=True)
    keys = shards.unpack(lines["bands"], np.uint64)[0].reshape(-1, bands)[firsts]
    keys, order = arrays.sort_hashes(keys.ravel())
    holders = ids[order // bands]
    is_witness = arrays.run_start_mask(keys)
    owners, sizes = shards.route_to_shards(keys[is_witness], shard_count)
    yield pa.record_batch(
        {
            "group": owners.astype(np.int64),
            "keys": shards.pack_keys(keys[is_witness], sizes, _KEY_BYTES),
            "ids": shards.pack(holders[is_witness], sizes),
        }
    )

    collides_here = ~(is_witness & np.append(is_witness[1:], True))
    keys = keys[collides_here]
    holders = holders[collides_here]
    if len(keys):
        short_keys = keys << np.uint64(64 - 8 * _KEY_BYTES)
        buckets = _bucket_ids(short_keys, *shards.route_to_shards(keys, shard_count))
        yield pa.record_batch(
            {
                "group": [np.bitwise_xor.reduce(ids) | np.iinfo(np.int64).min],
                "keys": shards.pack(buckets, np.array([len(keys)])),
                "ids": shards.pack(holders, np.array([len(keys)])),
            }
        )


def _bucket_ids(
    short_keys: np.ndarray, owners: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return short_keys ^ np.repeat(arrays.mix64(owners.astype(np.uint64)), sizes)


def _find_collisions(postings: pa.Table) -> pa.Table:
    groups = postings["group"].to_numpy()
    if groups[0] < 0:
        keys, _ = shards.unpack(postings["keys"], np.uint64)
    else:
        short_keys, sizes = shards.unpack_keys(postings["keys"], _KEY_BYTES)
        keys = _bucket_ids(short_keys, groups, sizes)
    keys, order = arrays.sort_hashes(keys)
    ids = shards.unpack(postings["ids"], np.int64)[0][order]
    is_new_key = arrays.run_start_mask(keys)
    bucket = np.cumsum(is_new_key) - 1
    is_shared = np.zeros(len(keys), bool)
    is_shared[bucket[arrays.run_start_mask(ids) & ~is_new_key]] = True
    members = is_shared[bucket]
    return pa.table({"bucket": keys[members].view(np.int64), "id": ids[members]})


def _find_first_occurrences(lines: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per distinct line: its first ``place``, its ``copies`` and whether it ``has_candidate``."""
    place = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "line_no"
    )
    return (
        lines.filter("id IS NOT NULL")
        .select("id", place.alias("place"))
        .unionByName(buckets.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.min("place").alias("place"),
            F.count("place").alias("copies"),
            F.bool_or(F.isnull("place")).alias("has_candidate"),
        )
    )


def _first_position_per_component(
    texts: DataFrame,
    buckets: DataFrame,
    firsts: DataFrame,
    link: Linker,
    stash: Materializer,
) -> DataFrame:
    """The earliest ``place`` in each component of the lines that have a candidate."""
    wanted = firsts.groupBy("place.row_key").agg(
        F.collect_list(F.struct("id", "place", "copies")).alias("wanted")
    )
    fetched = F.transform(
        "wanted",
        lambda one: one.withField("line", F.get("lines", one["place"]["line_no"])),
    )
    candidates = stash(
        texts.join(wanted, "row_key")
        .select(
            "wanted", F.explode(F.array(_split_lines(F.col("text")))).alias("lines")
        )
        .select(F.inline(fetched))
        .dropDuplicates(["id"]),
        "candidates",
    )
    traits = candidates.selectExpr(
        "id",
        "true AS host",
        f"{_SHINGLE_BYTES}L * length(line) AS bytes",
        "-copies AS oddness",
    )
    items = candidates.select("id", F.col("line").cast("binary"))
    roots = link_buckets(buckets.join(traits, "id"), items, link, SIDE_LINES, stash)

    placed = candidates.join(roots, "id", "left").selectExpr(
        "place", "coalesce(root, id) AS component"
    )
    return (
        placed.groupBy("component").agg(F.min("place").alias("place")).select("place")
    )


def _shingle_overlaps(
    lines: list[str], shingle_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each line has, and how many each two different ones share."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    windows = lengths - shingle_chars + 1
    hashes = arrays.rolling_hash(_code_points(lines).astype(np.uint64), shingle_chars)
    within_a_line = arrays.concat_ranges(np.cumsum(lengths) - lengths, windows)
    shingles, order = arrays.sort_hashes(hashes[within_a_line] * arrays.HASH_MULTIPLIER)
    holders = arrays.group_indices(windows)[order]
    is_new = arrays.run_start_mask(shingles)
    distinct = is_new | arrays.run_start_mask(holders)
    holders = holders[distinct]
    is_new = is_new[distinct]
    sizes = np.bincount(holders)

    # Only shingles with several holders get a column in the matrix of lines by shingles.
    is_shared = ~(is_new & np.append(is_new[1:], True))
    holders = holders[is_shared]
    columns = np.cumsum(is_new[is_shared])
    overlaps = np.zeros((len(lines), len(lines)))
    step = _MATRIX_CELLS // len(lines)
    while len(columns):
        count = columns.searchsorted(columns[0] + step)
        own = columns[:count] - columns[0]
        matrix = np.zeros((len(lines), own[-1] + 1), np.float32)
        matrix[holders[:count], own] = 1
        overlaps += matrix @ matrix.T
        holders = holders[count:]
        columns = columns[count:]
    return sizes, overlaps


def _shingles(line: str, shingle_chars: int) -> set[str]:
    return {
        line[at : at + shingle_chars] for at in range(len(line) - shingle_chars + 1)
    }


def _union_similar_lines(
    rows: list[Any], forest: UnionFind, shingle_chars: int, ratio: Fraction
) -> None:
    lines = [_decode_and_pad(row.line.lower().strip(), shingle_chars) for row in rows]
    part, whole = ratio.as_integer_ratio()
    if sum(map(len, lines)) * len(lines) <= _SMALL_TILE:
        sets = (_shingles(line, shingle_chars) for line in lines)
        for (one, ours), (other, theirs) in combinations(zip(rows, sets), 2):
            if len(ours & theirs) * (part + whole) >= (len(ours) + len(theirs)) * part:
                forest.unite(one.component, other.component)
        return
    sizes, overlaps = _shingle_overlaps(lines, shingle_chars)
    linked = overlaps * (part + whole) >= (sizes[:, None] + sizes) * part
    # A search through the links visits each line once, however many of them there are.
    unseen = linked.any(axis=0)
    for first in np.flatnonzero(unseen).tolist():
        frontier = [first] if unseen[first] else []
        while frontier:
            unseen[frontier] = False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unseen).tolist()
            for reached in frontier:
                forest.unite(rows[first].component, rows[reached].component)


def _rebuild_documents(documents: DataFrame, kept: DataFrame) -> DataFrame:
    rows = documents.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    # Coming from a generator, the lines are split once and not for every use.
    split = rows.join(kept, "row_key", "left").select(
        "row",
        F.coalesce("kept", F.array()).alias("kept"),
        F.explode(F.array(_split_lines(F.col("row.text")))).alias("lines"),
    )
    text = F.array_join(
        F.transform("kept", lambda number: F.get("lines", number)), "\n"
    )
    changed = (
        F.col("row")
        .withField("text", F.when(F.isnotnull("lines"), text))
        .withField("n_lines", F.zeroifnull(F.array_size("lines")).cast("long"))
        .withField(
            "n_removed",
            F.zeroifnull(F.array_size("lines") - F.size("kept")).cast("long"),
        )
    )
    return split.select(F.inline(F.array(changed)))
