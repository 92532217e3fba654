"""SQL ``MERGE`` semantics as DataFrame transformations, for plain Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ordering columns that determine the latest update for a key.
ISSUE_ORDER = ["issued_ts", "update_id"]


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Return the latest row for each non-null key, according to the ``order`` columns.

    Partial aggregation means each task shuffles only one row per key, even for a hot key.
    """
    agg_exprs = [
        F.expr(f"max_by({name}, struct({', '.join(order)})) AS {name}")
        for name in df.columns
        if name != key
    ]
    return df.filter(f"{key} IS NOT NULL").groupBy(key).agg(*agg_exprs)


def upsert_latest(target: DataFrame, changes: DataFrame, order: str) -> DataFrame:
    """Upsert the latest change for each key into ``target``, whose first column is the key."""
    key = target.columns[0]
    unchanged = target.join(changes.select(key), key, "left_anti")
    return unchanged.unionByName(latest_per_key(changes, key, [order]).drop(order))


def merge(target: DataFrame, source: DataFrame, key: str, *, insert: bool) -> DataFrame:
    """Merge ``source`` into ``target`` and record the action for each row in ``outcome``.

    A matched row is overwritten with every ``source`` column, including nulls, and keeps its other
    columns ('replaced'). An unmatched source row is 'inserted' if ``insert`` is set and ignored
    otherwise. All other rows are 'kept'. Duplicate source keys fail the job.
    """
    update_cols = [name for name in source.columns if name != key]
    duplicate_key_error = (
        f"raise_error(concat('several source rows have the {key} ', {key}))"
    )
    source_rows = source.filter(f"{key} IS NOT NULL").selectExpr(
        key,
        f"if(count(*) OVER (PARTITION BY {key}) = 1, struct({', '.join(update_cols)}), {duplicate_key_error})"
        " AS incoming",
    )
    target_rows = target.selectExpr("*", "true AS stored")
    joined = target_rows.join(source_rows, key, "full" if insert else "left")
    return joined.selectExpr(
        *(
            (
                f"if(incoming IS NULL, {name}, incoming.{name}) AS {name}"
                if name in update_cols
                else name
            )
            for name in target.columns
        ),
        *(f"incoming.{name}" for name in update_cols if name not in target.columns),
        "CASE WHEN incoming IS NULL THEN 'kept' WHEN stored THEN 'replaced' ELSE 'inserted' END"
        " AS outcome",
    )
