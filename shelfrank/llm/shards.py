"""Shuffle hashed keys as packed arrays, at a tenth of the cost of one Spark row per key.

Documents are partitioned into blocks of bounded size. Each block pre-aggregates and sorts its keys,
then sends one row to each shard, which owns a hash range. Even a hot key therefore reaches its
shard at most once per block, and responses ordered by shard align with the block's sorted keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import count_runs, group_offsets

# Text bytes per block: about a million words, whose arrays use roughly 150 MB of task memory.
BLOCK_BYTES = 6 * 2**20

# Duplicate rows hash to the same block, so they are collapsed if any doc_id exceeds this row count.
MAX_INLINE_REPEATS = 16

# Maximum number of duplicate rows that a task expands per chunk.
UNFOLD_ROWS = 10_000


def count_blocks(documents: DataFrame) -> int:
    """Return the number of blocks needed for all the text, with at least one per core."""
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / BLOCK_BYTES), parallelism)


def partition_into_blocks(documents: DataFrame, blocks: int) -> DataFrame:
    """Return rows of doc_id, text, a duplicate count ``repeats`` and a hash-assigned ``block``.

    Duplicate texts are spread across blocks by id. Collapsing those with the same or a null id
    costs another shuffle of the texts, so it is done only if id counts show a block could overflow.
    """
    df = documents.select(F.col("doc_id").cast("long"), "text")
    if (
        df.groupBy("doc_id")
        .count()
        .filter(F.col("count") > MAX_INLINE_REPEATS)
        .isEmpty()
    ):
        df = df.withColumn("repeats", F.lit(1).cast("long"))
    else:
        df = df.groupBy("doc_id", "text").agg(F.count("*").alias("repeats"))
    return df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), blocks).cast("int")
    )


def expand_repeats(results: DataFrame) -> DataFrame:
    """Emit each row of a materialized table ``repeats`` times, splitting big counts across tasks."""
    num_partitions = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    duplicates = (
        results.filter("repeats > 1")
        .selectExpr("*", f"explode(sequence(1, repeats - 1, {UNFOLD_ROWS})) AS done")
        .repartition(num_partitions)
        .selectExpr("*", f"explode(sequence(1, least(repeats - done, {UNFOLD_ROWS})))")
    )
    return results.union(duplicates.select(results.columns)).drop("repeats")


def rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup a partition's Arrow batches into tables of about ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        slice_rows = max(1, len(batch) * size // max(4 * batch.nbytes, 1))
        for start in range(0, len(batch), slice_rows):
            buffer.append(batch.slice(start, slice_rows))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def route_to_shards(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition the keys, returning ascending shard ids and the key count for each."""
    return count_runs(
        ((sorted_keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int32)
    )


def pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack values into a binary column, with ``counts[i]`` values in row ``i``."""
    offsets = pa.array(group_offsets(counts) * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, data])


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and the value count per row."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def pack_keys(keys: np.ndarray, counts: np.ndarray, width: int) -> pa.Array:
    """Like ``pack``, but keep only the low ``width`` bytes per key; the shard implies the rest."""
    return pack(
        keys.view([("low", f"V{width}"), ("high", f"V{8 - width}")])["low"], counts
    )


def unpack_keys(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return truncated keys as integers comparable within a shard, and the key count per row."""
    truncated_keys, counts = unpack(column, f"V{width}")
    keys = np.zeros(
        len(truncated_keys), [("zeros", f"V{8 - width}"), ("short", f"V{width}")]
    )
    keys["short"] = truncated_keys
    return keys.view(np.uint64), counts
