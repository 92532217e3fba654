"""A plain Parquet table store that commits each step atomically.

A step writes its rows to new folders, then commits by adding one small file to the run log that
lists those folders and the step's metrics. The step is invisible to readers until that file
exists, and is never reapplied once it does. Nothing is overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.merge import upsert_latest
from shelfrank.sources.files import HadoopFolder, read_folder, write_folder
from shelfrank.sources.tables import Table

logger = logging.getLogger(__name__)

RUN_LOG = Table(
    "run_log",
    {
        "version": "int",
        "step": "string",
        "published_at": "timestamp",
        "options": "map<string,string>",
        "figures": "map<string,double>",
    },
)

# Above this many unread log entries (e.g. from a stream), bulk-read them in a single Spark job.
BACKLOG_THRESHOLD = 64

Tables = Mapping[str, DataFrame]
Options = Mapping[str, str | float | None]


class StoreConflictError(RuntimeError):
    """A run conflicts with the committed state; continuing would lose or duplicate data."""


class Store:
    """A snapshot of the published tables and run log under one folder, taken when it is opened.

    If ``before`` is set, the snapshot is the state just before that step. Concurrency control is
    optimistic, so jobs may share a store as long as they write different tables: publishing loads
    any concurrent commits, and fails if they modified a table that this step also modifies.
    """

    def __init__(self, spark: SparkSession, uri: str, before: str | None = None):
        self.spark = spark
        self.folder = HadoopFolder(spark, uri)
        self._steps: dict[str, dict] = {}
        self._parts: dict[str, list[dict]] = {}
        self.catch_up(before)

    def catch_up(self, before: str | None = None) -> set[str]:
        """Load the steps committed by other jobs and return the tables that they changed."""
        changed_tables = set()
        for entry in self._entries_from(len(self._steps) + 1):
            if entry["step"] == before:
                break
            self._remember(entry)
            changed_tables |= {part["table"] for part in entry["parts"]}
        return changed_tables

    def finished(self, step: str) -> bool:
        """Return whether the step is committed to the run log."""
        return step in self._steps

    def steps(self, prefix: str) -> list[str]:
        """Return the committed steps whose names start with ``prefix``, oldest first."""
        return [step for step in self._steps if step.startswith(prefix)]

    def options(self, step: str) -> Options:
        """Return the settings and input metadata recorded by a committed step."""
        return self._steps[step].get("options", {})

    def require_options(self, step: str, options: Options, hint: str) -> None:
        """Raise ``StoreConflictError`` if the step was committed with different option values."""
        recorded = self.options(step) if self.finished(step) else {}
        for name, value in options.items():
            if recorded.get(name) not in (None, value):
                raise StoreConflictError(
                    f"{step} had {name} = {recorded[name]}, not {value}; {hint}"
                )

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return sorted(self._parts)

    def holds(self, table: str) -> bool:
        """Return whether the table has been published."""
        return table in self._parts

    def patches(self, table: str) -> int:
        """Return the number of patches since the table's last full snapshot."""
        return sum(part["mode"] == "patch" for part in self._parts.get(table, []))

    def read(self, table: str) -> DataFrame:
        """Read the current version of a published table."""
        base, *deltas = self._parts[table]
        if self.patches(table):
            return upsert_latest(self._scan(base), self._scan(*deltas), "patch_no")
        return self._scan(base, *deltas)

    def location(self, table: str) -> str:
        """Return the subfolder of the table's latest full snapshot."""
        return self._parts[table][0]["folder"]

    def written_by(self, step: str, table: str) -> DataFrame:
        """Read the rows that a committed step wrote to a table."""
        return self._scan(
            *(part for part in self._steps[step]["parts"] if part["table"] == table)
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it has not been published yet."""
        return (
            self.read(table.name) if self.holds(table.name) else table.empty(self.spark)
        )

    def run_log(self) -> DataFrame:
        """Return one row per committed step, with its recorded options and metrics."""
        if not self._steps:
            return RUN_LOG.empty(self.spark)
        entries = self.spark.read.schema(RUN_LOG.schema).json(f"{self.folder.uri}/log")
        return entries.filter(F.col("version") <= len(self._steps))

    def unused_folders(self) -> list[str]:
        """List folders of superseded versions and failed steps, for a retention policy to expire.

        The result may include folders of in-progress steps, so expire them by age.
        """
        in_use = {part["folder"] for parts in self._parts.values() for part in parts}
        candidates = (
            f"tables/{table}/{version}"
            for table in self.folder.children("tables")
            for version in self.folder.children(f"tables/{table}")
            if int(version.partition("-")[0]) <= len(self._steps)
        )
        return [
            f"{self.folder.uri}/{folder}"
            for folder in candidates
            if folder not in in_use
        ]

    def publish(
        self,
        step: str,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        patch: Tables | None = None,
        buckets: int | None = None,
        options: Options | None = None,
        figures: Callable[[], Mapping[str, float | None]] = dict,
    ) -> None:
        """Commit the changes of ``step`` atomically, unless the step is already committed.

        ``replace`` writes full snapshots and ``append`` adds rows to an append-only table.
        ``patch`` upserts rows into a published table, keyed on the first column, so a stream can
        write only what a batch changed. ``figures`` is called after the writes to collect metrics.
        If ``buckets`` is set, full snapshots are bucketed by their first column, so that later
        steps can join on it without a shuffle.
        """
        if self.finished(step):
            return
        snapshots = (replace or {}).items()
        parts = [
            self._write(name, rows, "replace", buckets) for name, rows in snapshots
        ]
        parts += [
            self._write(name, rows, "append") for name, rows in (append or {}).items()
        ]
        for name, rows in (patch or {}).items():
            patch_rows = rows.withColumn("patch_no", F.lit(len(self._parts[name])))
            parts.append(self._write(name, patch_rows, "patch"))
        entry = {"step": step, "parts": parts, "options": dict(options or {})}
        entry["figures"] = dict(figures())
        self.folder.make("log")
        while not self._commit(entry):
            conflicts = self.catch_up() & {part["table"] for part in parts}
            if self.finished(step):
                return
            if conflicts:
                raise StoreConflictError(
                    f"another job changed {min(conflicts)} during {step}"
                )
        self._remember(entry)
        logger.info("finished %s %s", step, entry["figures"])

    def _entries_from(self, version: int) -> Iterator[dict]:
        """Yield consecutive run log entries in order, starting at ``version``."""
        if self.folder.exists(_log_entry_path(version + BACKLOG_THRESHOLD)):
            lines = self.spark.read.text(f"{self.folder.uri}/log").collect()
            entries = {
                entry["version"]: entry
                for entry in (json.loads(line) for (line,) in lines)
            }
            while version in entries:
                yield entries[version]
                version += 1
        while self.folder.exists(_log_entry_path(version)):
            yield json.loads(self.folder.read_text(_log_entry_path(version)))
            version += 1

    def _commit(self, entry: dict) -> bool:
        """Append the entry to the run log; return False if another job committed that version."""
        now = datetime.now(UTC).isoformat(timespec="milliseconds")
        record = entry | {"version": len(self._steps) + 1, "published_at": now}
        try:
            self.folder.create_text(
                _log_entry_path(record["version"]), json.dumps(record)
            )
        except FileExistsError:
            return False
        return True

    def _remember(self, entry: dict) -> None:
        self._steps[entry["step"]] = entry
        for part in entry["parts"]:
            if part["mode"] == "replace":
                self._parts.pop(part["table"], None)
            self._parts.setdefault(part["table"], []).append(part)

    def _write(
        self, table: str, rows: DataFrame, mode: str, buckets: int | None = None
    ) -> dict:
        folder = f"tables/{table}/{len(self._steps) + 1:010d}-{uuid.uuid4().hex[:8]}"
        write_folder(rows, f"{self.folder.uri}/{folder}", buckets=buckets)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
        part = {"table": table, "mode": mode, "folder": folder, "schema": schema}
        return part | {"buckets": buckets} if buckets else part

    def _scan(self, *parts: dict) -> DataFrame:
        folders = [f"{self.folder.uri}/{part['folder']}" for part in parts]
        if len(parts) == 1:
            return read_folder(
                self.spark, folders[0], parts[0]["schema"], parts[0].get("buckets")
            )
        return self.spark.read.schema(parts[-1]["schema"]).parquet(*folders)


def _log_entry_path(version: int) -> str:
    return f"log/{version:010d}.json"


def observe_sums(
    rows: DataFrame, /, **expressions: str
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Sum SQL expressions as ``rows`` is written; the returned function then gets the totals."""
    observation = Observation()
    sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in expressions.items())

    def get_totals() -> dict[str, int]:
        metrics = observation.get
        return {name: metrics.get(name) or 0 for name in expressions}

    return rows.observe(observation, *sums), get_totals


def new_run_id() -> str:
    """Generate a unique id for a run that does not resume an earlier one."""
    return uuid.uuid4().hex
