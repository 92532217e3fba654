"""Count the inversions of a permutation without enumerating all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def count_inversions(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the inversions in each of several concatenated permutations of 1..n.

    As in merge sort, every pair is split across the two halves of exactly one block. Each pass
    doubles the block size and processes all permutations at once, so there are log n passes.
    """
    perm_ids = np.repeat(np.arange(len(lengths)), lengths)
    index = np.arange(len(values))
    position = index - (np.cumsum(lengths) - lengths)[perm_ids]
    stride = int(lengths.max(initial=0)) + 1
    counts = np.zeros(len(lengths), dtype=np.int64)
    half_size = 1
    while (active := lengths[perm_ids] > half_size).any():
        perm_ids = perm_ids[active]
        index = index[active]
        position = position[active]
        values = values[active]
        block_offset = position % (2 * half_size)
        block_base = (index - block_offset) * stride
        is_right = block_offset >= half_size
        left_keys = np.sort((block_base + values)[~is_right])
        block_end = np.searchsorted(left_keys, block_base[is_right] + stride)
        np.add.at(
            counts,
            perm_ids[is_right],
            block_end - np.searchsorted(left_keys, (block_base + values)[is_right]),
        )
        half_size *= 2
    return counts


def inversions(permutation: Column | str) -> Column:
    """Count the out-of-order pairs in an array column that holds a permutation of 1..n."""

    @F.arrow_udf("bigint")
    def count_inversions_udf(permutations: pa.Array) -> pa.Array:
        lengths = permutations.value_lengths().to_numpy()
        return pa.array(count_inversions(permutations.flatten().to_numpy(), lengths))

    return count_inversions_udf(permutation)
