"""Intermediate tables that survive executor loss and are deleted when the operator finishes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfrank.session import session_settings
from shelfrank.sources.files import Materializer, scratch_tables

# A materialized table is never recomputed, so its shuffle files can be deleted after the write.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield ``materialize(df, purpose)``, which writes ``df`` to shared storage and reads it back.

    These tables are deleted on exit, so materialize the final result before leaving the context.
    """
    with scratch_tables() as materialize, session_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield materialize


def limit_write_tasks(materialize: Materializer, max_tasks: int) -> Materializer:
    """Limit a materializer to ``max_tasks`` write tasks, for callers that know their data size.

    Otherwise even a tiny table can use one task and one output file per shuffle partition.
    """
    return lambda df, purpose: materialize(df.coalesce(max_tasks), purpose)
