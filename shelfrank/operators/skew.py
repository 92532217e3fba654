"""Skew-aware joins and window computations that stay parallel on hot keys.

Choose a helper by workload:

* ``lookup`` for an enrichment join, where adaptive query execution (AQE) can detect skew by size;
* ``lookup_with_copies`` where it cannot, because exact duplicates compress to almost nothing;
* ``PartialBroadcastTable`` for inputs so large that rows with hot keys should not be shuffled;
* salting (``KeySalter``) for a join whose cost is far larger than its input size suggests;
* range partitioning (``with_slices``) for a running count or maximum, which needs ordered rows.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfrank.sources.files import materialize
from shelfrank.sources.tables import get_row_id_columns

# Hot keys are divided into splits, sized so that this many fill a shuffle partition.
SPLITS_PER_PARTITION = 8

# Caps the number of splits, and so the salt buckets and range boundaries that are broadcast.
MAX_SPLITS = 100_000

# A salt bucket (lane) with fewer rows than this does not justify replicating the other join side.
MIN_ROWS_PER_LANE = 2_000

# A key is hot if it exceeds the threshold in a sample of this size: about 0.1% of all rows.
HOT_KEY_SAMPLE_ROWS = 20_000
HOT_KEY_THRESHOLD = 20

# Spark's broadcast threshold is meant for size estimates from compressed files. A measured
# in-memory size may exceed it by this factor, up to a fixed cap.
MEASURED_SIZE_FACTOR = 10
MAX_BROADCAST_BYTES = 128 * 2**20

# Per-row memory overhead of a broadcast hash table.
ROW_OVERHEAD_BYTES = 64


def _get_num_splits(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    num_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = num_partitions or conf.get("spark.sql.shuffle.partitions")
    return min(SPLITS_PER_PARTITION * int(num_partitions), MAX_SPLITS)


def _get_broadcast_limit(table: DataFrame) -> int:
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    return min(MEASURED_SIZE_FACTOR * threshold, MAX_BROADCAST_BYTES)


def lookup(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows`` on keys that may be skewed in ``rows``. Null keys never match.

    AQE splits a hot key across tasks only if the join has its own shuffle on both sides and no
    downstream operator relies on its partitioning. Adding a hash of the keys to the join keys
    ensures this even next to an aggregation on the same keys. Spark still broadcasts the table if
    it is small enough.
    """
    # Equal numbers of different widths hash differently, so cast both sides to the same types.
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))
    left = rows.withColumn("key_hash", key_hash)
    right = table.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def lookup_with_copies(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Run a salted ``lookup`` for rows that may have many duplicates differing only in ``row_id``.

    Hot keys (about a thousand at most) are detected by sampling, and only their hashes are
    collected. Salting their rows affects load balancing, never the result.
    """
    fraction = HOT_KEY_SAMPLE_ROWS / max(rows.count(), HOT_KEY_SAMPLE_ROWS)
    key_hash = F.xxhash64(*keys)
    num_salts = _get_num_splits(rows)
    key_counts = rows.sample(fraction, seed=0).groupBy(key_hash).count()
    hot_keys = key_counts.filter(
        F.col("count") > max(HOT_KEY_THRESHOLD, fraction * MIN_ROWS_PER_LANE)
    )
    is_hot = key_hash.isin([row[0] for row in hot_keys.collect()])
    salt = F.when(is_hot, F.pmod("row_id", num_salts)).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = rows.withColumn("lane", salt)
    replicated = table.withColumn("lane", all_salts)
    return lookup(salted, replicated, [*keys, "lane"]).drop("lane")


def _estimate_table_size(table: DataFrame, key: str) -> tuple[int, int]:
    """Return the row count and estimated in-memory size in bytes.

    Assumes that all columns other than ``key`` are strings or numbers.
    """
    string_cols = [
        name for name, dtype in table.dtypes if name == key or dtype == "string"
    ]
    string_bytes = " + ".join(f"octet_length(string({name}))" for name in string_cols)
    row_bytes = f"{string_bytes} + {8 * len(table.columns) + ROW_OVERHEAD_BYTES}"
    return tuple(table.selectExpr("count(*)", f"coalesce(sum({row_bytes}), 0)").first())


def fits_broadcast(table: DataFrame, key: str) -> bool:
    """Return whether a table with fixed-width non-key columns is small enough to broadcast.

    The in-memory size is estimated in one pass over the keys. Returns False if broadcast joins
    are disabled.
    """
    limit = _get_broadcast_limit(table)
    return limit > 0 and _estimate_table_size(table, key)[1] <= limit


def lookup_numbers(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Use a broadcast join if the table's measured size allows it, else fall back to ``lookup``.

    Measuring is far cheaper than shuffling the rows by key and back, as a larger table requires.
    """
    if fits_broadcast(table, key):
        return rows.join(F.broadcast(table), key, how)
    return lookup(rows, table, [key], how)


class PartialBroadcastTable:
    """A lookup table for left joins that broadcasts as much of its data as the limit allows.

    If the table is too large, only the most frequent keys in ``sample`` are broadcast. Rows with
    those keys are joined map-side, and only the rest are shuffled. The sample affects which rows
    are shuffled, never the result.
    """

    def __init__(self, table: DataFrame, key: str, sample: DataFrame):
        limit = _get_broadcast_limit(table)
        row_count, size_bytes = (
            _estimate_table_size(table, key) if limit > 0 else (0, 0)
        )
        self._table = table
        self._key = key
        self._may_broadcast = limit > 0
        self.is_split = size_bytes > limit > 0
        if self.is_split:
            # Each hot key is broadcast twice: with its values, and alone for the anti join.
            max_keys = limit // (size_bytes // row_count + ROW_OVERHEAD_BYTES)
            self._frequent = _find_hot_keys(sample, key, max_keys)

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` with the table."""
        if self.is_split:
            broadcast_joined = self.in_place(rows).filter("at_hand").drop("at_hand")
            return broadcast_joined.unionByName(self.moved(rows))
        if self._may_broadcast:
            return rows.join(F.broadcast(self._table), self._key, "left")
        return lookup(rows, self._table, [self._key])

    def in_place(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` with the broadcast part of a split table.

        ``at_hand`` flags the rows that need no shuffle because their key is broadcast or null.
        """
        hot_keys = self._frequent.selectExpr("*", "true AS at_hand")
        hot_lookup = hot_keys.join(self._table.hint("merge"), self._key, "left")
        joined = rows.join(F.broadcast(hot_lookup), self._key, "left")
        return joined.withColumn(
            "at_hand", F.expr(f"coalesce(at_hand, isnull({self._key}))")
        )

    def moved(self, rows: DataFrame) -> DataFrame:
        """Sort-merge join the rows whose key is neither broadcast nor null with a split table."""
        non_null_rows = rows.filter(f"{self._key} IS NOT NULL")
        cold_rows = non_null_rows.join(
            F.broadcast(self._frequent), self._key, "left_anti"
        )
        return cold_rows.join(self._table.hint("merge"), self._key, "left")


def _find_hot_keys(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return about ``max_keys`` of the most frequent keys, deterministic across re-evaluations.

    Only a histogram of the key counts is collected, which has under √(2·rows) + 1 rows.
    """
    counts = materialize(
        rows.groupBy(key).agg(F.count("*").alias("hits")), "key-counts"
    )
    for frequency, num_keys in sorted(
        counts.groupBy("hits").count().collect(), reverse=True
    ):
        if num_keys > max_keys:
            tiebreaker = f"pmod(xxhash64({key}), {num_keys}) < {max_keys}"
            return counts.filter(
                f"hits > {frequency} OR (hits = {frequency} AND {tiebreaker})"
            ).select(key)
        max_keys -= num_keys
    return counts.select(key)


class KeySalter:
    """Salts the most frequent values of ``key`` in ``rows``; all other keys get one salt bucket.

    The number of salted keys is capped at the number of splits, so any other key is smaller than
    a split. Salting affects load balancing in a join on ``key`` and the salt column ``name``,
    never the result.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        name: str = "lane",
        lane_size: int | None = None,
    ):
        num_splits = _get_num_splits(rows)
        lane_size = lane_size or MIN_ROWS_PER_LANE
        self._key, self._name = key, name
        self._salted = F.broadcast(
            rows.groupBy(F.col(key).alias("hot_key"))
            .count()
            .filter(f"count > {lane_size} AND hot_key IS NOT NULL")
            .orderBy(F.desc("count"), "hot_key")
            .limit(num_splits)
            .selectExpr(
                "hot_key", f"least(ceil(count / {lane_size}), {num_splits}) AS lanes"
            )
        )

    def spread(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each row to a salt bucket. A ``row_id`` column distributes exact duplicates."""
        hash_cols = ", ".join([by, *get_row_id_columns(rows)])
        return self._with(rows, f"pmod(xxhash64({hash_cols}), coalesce(lanes, 1))")

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._with(table, "explode(sequence(0, coalesce(lanes, 1) - 1))")

    def _with(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        salted = rows.join(self._salted, F.expr(f"{self._key} = hot_key"), "left")
        return salted.selectExpr(*rows.columns, f"{salt_expr} AS {self._name}")


def with_slices(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Range-partition large groups into slices that are each a fraction of a shuffle partition.

    Adds ``place``, a struct of the ascending SQL sort keys in ``order``, and ``slice``, an index
    that increases with ``place`` and is null for unsplit groups. Rows with equal sort keys share a
    slice, unless a ``row_id`` column breaks the tie. All rows are kept: only the range boundaries
    are sampled, and they affect load balancing, never the result.

    ``rows`` is scanned several times, so it should be read directly from files.
    """
    keyed = rows.selectExpr(
        "*", f"struct({', '.join(order + get_row_id_columns(rows))}) AS place"
    )
    num_splits = _get_num_splits(rows)
    max_boundaries = 2 * num_splits - 1
    boundaries = materialize(
        keyed.select(F.col(group).alias("cut_group"), "place")
        .sample(min(1.0, num_splits / max(rows.count(), 1)), seed=0)
        .limit(max_boundaries)
        .groupBy("cut_group")
        .agg(F.sort_array(F.collect_list("place")).alias("cuts")),
        "cuts",
    )
    sliced = keyed.join(
        F.broadcast(boundaries), F.expr(f"{group} <=> cut_group"), "left"
    )
    sliced = sliced.withColumn("slice", F.expr("if(cuts IS NULL, NULL, 0)"))
    # Binary search for the number of boundaries at or before each row's sort key.
    for bit in reversed(range(max_boundaries.bit_length())):
        step = f"if(get(cuts, slice + {2**bit - 1}) <= place, slice + {2**bit}, slice)"
        sliced = sliced.withColumn("slice", F.expr(step))
    # The explode blocks predicate pushdown: a filter on the slice would otherwise be pushed
    # through the search, and its expression would triple in size at every step.
    return sliced.selectExpr(*keyed.columns, "explode(array(slice)) AS slice")


def preceding_slices_window(group: str) -> WindowSpec:
    """Return a window over the preceding slices of the same group, given one row per slice."""
    return (
        Window.partitionBy(group)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add a ``row_number`` per group without sorting an entire large group in one task."""
    return _running_aggregate(
        rows, group, order, F.lit(1), name, F.sum, lambda a, b: F.zeroifnull(a) + b
    )


def running_max(
    rows: DataFrame, group: str, order: list[str], value: Column, name: str
) -> DataFrame:
    """Add the maximum non-null ``value`` in the group up to and including each row."""
    return _running_aggregate(rows, group, order, value, name, F.max, F.greatest)


def _running_aggregate(
    rows: DataFrame,
    group: str,
    order: list[str],
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per slice and combine it with that of the preceding slices."""
    sliced = with_slices(rows, group, order)
    # Only split groups need a prefix aggregate, so this has at most two rows per range boundary.
    prefix_aggregates = (
        sliced.filter("slice IS NOT NULL")
        .groupBy(group, "slice")
        .agg(aggregate(value).alias("subtotal"))
        .select(
            F.col(group).alias("cut_group"),
            F.col("slice").alias("cut_slice"),
            aggregate(F.col("subtotal"))
            .over(preceding_slices_window(group))
            .alias("carried"),
        )
    )
    slice_window = Window.partitionBy(group, "slice").orderBy("place")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.withColumn(name, aggregate(value).over(running_window))
        .join(
            F.broadcast(prefix_aggregates),
            F.expr(f"{group} <=> cut_group AND slice = cut_slice"),
            "left",
        )
        .select(*rows.columns, combine(F.col("carried"), F.col(name)).alias(name))
    )
