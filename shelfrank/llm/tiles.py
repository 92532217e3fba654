"""Compute connected components from candidate buckets without enumerating each bucket's pairs.

Items are compared in tiles of bounded size, and each tile emits only a spanning forest of its edges.
The first pass assigns each item to one tile with the pivot (most typical member) of its largest
bucket, which merges large groups of near duplicates in linear time. The second pass covers every
pair that shares a bucket and may still be disconnected, so the components are exactly those of all
verified edges.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.union_find import UnionFind, connected_components
from shelfrank.operators.skew import lookup
from shelfrank.sources.files import Materializer

# Average memory budget for the items on one side of a tile.
TILE_SIDE_BYTES = 32 * 2**20

# Number of items that share one replica of their pivot in the first pass.
PIVOT_PROBES = 32

# Callback that merges the ``component`` of matching rows in a tile. Rows also carry the item's
# columns and ``host``: a pair only needs comparing if at least one of the two is a host.
Linker = Callable[[list[Any], UnionFind], None]

# The item columns a cheap prefilter needs, and a function returning the rows that may have a match.
Prefilter = tuple[list[str], Callable[[list[Any]], list[Any]]]


def link_buckets(
    members: DataFrame,
    items: DataFrame,
    linker: Linker,
    items_per_side: int,
    materialize: Materializer,
    prefilter: Prefilter | None = None,
) -> DataFrame:
    """Return (id, root) for each non-root item, where root is the minimum id in its component.

    ``members`` has one row per (bucket, id), with ``host``, the ``bytes`` needed to compare the
    item, and ``oddness``, which is low for items that are likely to be similar to many others.
    ``items`` has one row per id. A tile has two sides of about ``items_per_side`` items, or fewer
    if they are large. With a ``prefilter``, the second pass shuffles full rows only for items that
    pass it.
    """
    members = materialize(_prune_buckets(members, items_per_side), "buckets")
    pivot_edges = materialize(
        _link_within_tiles(_assign_pivot_tiles(members), items, linker), "links"
    )
    roots = connected_components(pivot_edges, materialize)

    assignments = materialize(
        _assign_remaining_tiles(lookup(members, roots, ["id"])), "tiles"
    )
    if prefilter:
        assignments = materialize(
            _apply_prefilter(assignments, items, prefilter), "tiles"
        )
    if assignments.isEmpty():
        return roots
    new_edges = materialize(_link_within_tiles(assignments, items, linker), "links")
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges), materialize)
    )


def list_links(
    members: DataFrame,
    items: DataFrame,
    compute_overlaps: Callable[[list[Any]], Iterable[tuple[int, int, int]]],
    items_per_side: int,
    materialize: Materializer,
    prefilter: Prefilter,
) -> DataFrame:
    """Like ``link_buckets``, but return every (id, other_id, overlap) from ``compute_overlaps``."""
    members = materialize(_prune_buckets(members, items_per_side), "buckets")
    assignments = _assign_remaining_tiles(members.withColumn("root", F.col("id")))
    assignments = materialize(_apply_prefilter(assignments, items, prefilter), "tiles")
    return _apply_per_tile(
        assignments, items, compute_overlaps, ["id", "other_id", "overlap"]
    ).distinct()


def _prune_buckets(members: DataFrame, items_per_side: int) -> DataFrame:
    """Drop buckets with no candidate pair and deduplicate buckets with identical members."""
    load = F.greatest(
        F.lit(1 / items_per_side), F.least(F.col("bytes") / TILE_SIDE_BYTES, F.lit(1))
    )
    members = members.withColumn("load", load)
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.sum("load").alias("bucket_load"),
            F.bool_or("host").alias("has_host"),
            F.bit_xor(F.xxhash64("id", "host")).alias("cast"),
            F.min(F.struct("oddness", "id"))["id"].alias("pivot"),
        )
        .filter("size > 1 AND has_host")
        .groupBy("cast")
        .agg(F.min(F.struct("bucket", "size", "bucket_load", "pivot")).alias("one"))
        .select("one.*")
    )
    return lookup(
        members.select("bucket", "id", "host", "load"), buckets, ["bucket"], "inner"
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    largest_buckets = (
        members.filter("id != pivot")
        .groupBy("id")
        .agg(F.max(F.struct("size", "bucket", "bucket_load", "pivot")).alias("home"))
        .select("id", "home.*")
    )
    num_tiles_expr = f"ceil(greatest(bucket_load, size / {PIVOT_PROBES}))"
    tile_expr = f"xxhash64(bucket, pmod(xxhash64(id), {num_tiles_expr})) AS tile"
    assignments = largest_buckets.selectExpr(
        tile_expr, "explode(array(id, pivot)) AS id"
    ).distinct()
    return assignments.selectExpr("*", "id AS component", "true AS host")


def _assign_remaining_tiles(members_with_roots: DataFrame) -> DataFrame:
    """Assign every pair in a bucket to a tile, except pairs within its largest ``idle`` group.

    A group is idle if its members need not be compared with each other: either one component or all
    non-hosts. A giant component plus a few other items thus needs only a linear number of tiles.
    """
    members = members_with_roots.selectExpr(
        "bucket",
        "size",
        "bucket_load",
        "id",
        "host",
        "load",
        "coalesce(root, id) AS component",
    )
    groups_expr = "explode(if(host, array(component), array(component, NULL))) AS party"
    unresolved_buckets = (
        members.selectExpr("*", groups_expr)
        .groupBy("bucket", "size", "bucket_load", "party")
        .agg(F.count("*").alias("heads"), F.sum("load").alias("load"))
        .groupBy("bucket", "size", "bucket_load")
        .agg(F.max(F.struct("heads", "party", "load")).alias("idle"))
        .filter("idle.heads < size")
        .selectExpr(
            "bucket",
            "idle.party AS idle_party",
            "ceil(idle.load) AS idle_sides",
            "ceil(bucket_load - idle.load) AS busy_sides",
        )
    )
    return (
        lookup(members, unresolved_buckets, ["bucket"], "inner")
        .selectExpr("*", "coalesce(component = idle_party, NOT host) AS idle")
        .selectExpr(
            "*",
            "if(idle, -1 - pmod(xxhash64(id), idle_sides), pmod(xxhash64(id), busy_sides)) AS side",
            "explode(sequence(if(idle, 0, -idle_sides), busy_sides - 1)) AS facing",
        )
        .filter("side != facing")
        .selectExpr(
            "xxhash64(bucket, least(side, facing), greatest(side, facing)) AS tile",
            *("id", "component", "host"),
        )
    )


def _apply_prefilter(
    assignments: DataFrame, items: DataFrame, prefilter: Prefilter
) -> DataFrame:
    columns, filter_candidates = prefilter

    def filter_and_reassign(rows: list[Any]) -> Iterable[tuple[int, int, int]]:
        candidates = filter_candidates(rows)
        # Key the tile by its members, so identical sets from different buckets are compared once.
        tile_id = hash(frozenset(row.id for row in candidates))
        return ((tile_id, row.id, row.component) for row in candidates)

    reassigned = _apply_per_tile(
        assignments,
        items.select("id", *columns),
        filter_and_reassign,
        ["tile", "id", "component"],
    )
    return reassigned.distinct().withColumn("host", F.lit(True))


def _link_within_tiles(
    assignments: DataFrame, items: DataFrame, linker: Linker
) -> DataFrame:
    def build_spanning_forest(rows: list[Any]) -> list[tuple[int, int]]:
        forest = UnionFind()
        linker(rows, forest)
        return forest.links()

    return _apply_per_tile(assignments, items, build_spanning_forest, ["id", "root"])


def _apply_per_tile(
    assignments: DataFrame,
    items: DataFrame,
    func: Callable[[list[Any]], Iterable],
    output_columns: list[str],
) -> DataFrame:
    """Apply ``func`` to each tile's rows. Most tiles are tiny, so many share one Arrow batch."""
    tile_items = lookup(assignments, items, ["id"], "inner")
    input_columns = tile_items.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Seat", input_columns)
        rows = (
            row
            for batch in batches
            for row in map(row_type, *batch.to_pydict().values())
        )
        tiles = (list(tile) for _, tile in groupby(rows, attrgetter("tile")))
        for results in batched(
            (result for tile in tiles for result in func(tile)), 10_000
        ):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*results)],
                output_columns,
            )

    partitioned = tile_items.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in output_columns)
    )
