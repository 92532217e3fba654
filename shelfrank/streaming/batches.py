"""Shared streaming helpers for micro-batch processing, lookup pruning and deduplication."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.session import session_settings
from shelfrank.sources.files import scratch_table
from shelfrank.sources.store import Store, StoreConflictError

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

QUERY_SETTINGS = {
    # Keep state on executor disks instead of the heap, and upload only each batch's changes.
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Let a restarted query reuse the previous run's compiled code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}

# For batches of up to this many rows, the keys are pushed down to the Parquet scan as a filter.
MAX_FILTER_ROWS = 500

_RESTORE_HINT = "restore the stream's latest checkpoint, or start again on a new store"


def sort_by_key(table: DataFrame) -> DataFrame:
    """Sort a table by its first column to enable data skipping for selective key filters."""
    return table.orderBy(table.columns[0])


def make_key_filter(batch_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the rows whose ``key`` occurs in the batch."""
    keys_df = batch_df.select(key).dropna()
    key_values = [row[0] for row in keys_df.take(MAX_FILTER_ROWS + 1)]
    if len(key_values) > MAX_FILTER_ROWS:
        return lambda table: table.join(keys_df.distinct(), key, "left_semi")
    predicate = F.col(key).isin(sorted(set(key_values)))
    return lambda table: table.filter(predicate)


def should_use_full_table(batch_df: DataFrame, table: DataFrame) -> bool:
    """Return whether the batch is so large that using the full table is cheaper than pruning it."""
    row_count = batch_df.count()
    return row_count > MAX_FILTER_ROWS and row_count >= table.count()


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    query_name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Refresh the store and call ``process_batch(batch_df, step)`` for each micro-batch.

    After a failure, Spark replays the last batch with the same batch ID and therefore the same
    ``step``, so anything already published under that step is not applied again. A different or
    stale checkpoint would reuse batch IDs for new rows, so it raises ``StoreConflictError``.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark_context = batch_df.sparkSession.sparkContext
        checkpoint_options = {
            "query_id": spark_context.getLocalProperty("sql.streaming.queryId")
        }
        store.catch_up()
        store.publish(f"{query_name}/start", options=checkpoint_options)
        store.require_options(f"{query_name}/start", checkpoint_options, _RESTORE_HINT)
        if store.finished(f"{query_name}/{batch_id + 1}"):
            raise StoreConflictError(
                f"{query_name} is past its batch {batch_id}; {_RESTORE_HINT}"
            )
        # Stateful queries disable adaptive execution, but per-batch joins need it to handle skew.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, f"{query_name}/{batch_id}")

    return stream_df.writeStream.foreachBatch(handle_batch)


def for_each_deduplicated_batch(
    stream_df: DataFrame,
    key: str,
    store: Store,
    query_name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Like ``for_each_batch``, but process only the first delivery of each ``key``.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state retains every
    key. Spark deduplicates a stream only after the shuffle, where a hot key would overload one
    task, so each Arrow batch is deduplicated before the shuffle. Pass only the required columns.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    def materialize_and_process(batch_df: DataFrame, step: str) -> None:
        # Reading the batch updates the state, so read it once even if a replay needs no rows.
        with scratch_table(batch_df, "new-rows") as new_rows_df:
            process_batch(new_rows_df, step)

    deduplicated_df = stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([key])
    return for_each_batch(deduplicated_df, store, query_name, materialize_and_process)
