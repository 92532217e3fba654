"""Helpers for folders and scratch tables on the cluster's shared file system."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to a scratch table named after its purpose, and reads it back.
Materializer = Callable[..., DataFrame]


def _hadoop_path(spark: SparkSession, uri: str):
    return spark._jvm.org.apache.hadoop.fs.Path(uri)


def _get_file_system(spark: SparkSession, uri: str):
    return _hadoop_path(spark, uri).getFileSystem(spark._jsc.hadoopConfiguration())


class HadoopFolder:
    """A folder accessed with the session's Hadoop configuration, at any URI Spark can read."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._spark = spark
        self._fs = _get_file_system(spark, uri)

    def _path(self, name: str):
        return _hadoop_path(self._spark, f"{self.uri}/{name}")

    def qualified(self, name: str) -> str:
        """Return the fully qualified URI of a file or subfolder."""
        return self._fs.makeQualified(self._path(name)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._path(name))

    def make(self, name: str) -> None:
        """Create a subfolder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted names in a subfolder, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target exists.

        This is safe against concurrent writers only where a rename is atomic and rejects an
        existing target, as on HDFS. Local disks, NFS mounts and S3 give no such guarantee.
        """
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"could not rename {name} to {new_name} in {self.uri}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        if self.exists(name):
            raise FileExistsError(f"{self.uri}/{name}")
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


@cache
def _get_local_temp_dir() -> str:
    """Return the local-mode fallback for the shared folder, which is deleted on process exit."""
    folder = tempfile.mkdtemp(prefix="shelfrank-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def new_scratch_uri(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the cluster's shared folder."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _get_local_temp_dir()
    return f"{root.rstrip('/')}/shelfrank/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    name = f"shelfrank_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_folder(
    rows: DataFrame,
    uri: str,
    partition_by: str | None = None,
    buckets: int | None = None,
) -> None:
    """Write a new Parquet folder, bucketed by the first column if ``buckets`` is set.

    Each task writes one file per bucket it has rows for, so repartition by that column first.
    """
    if not buckets:
        rows.write.parquet(uri, mode="errorifexists", partitionBy=partition_by)
        return
    spark = rows.sparkSession
    writer = rows.write.bucketBy(buckets, rows.columns[0])
    with _temp_table_name(spark) as name:
        path = HadoopFolder(spark, uri).qualified("")
        writer.saveAsTable(name, "parquet", partitionBy=partition_by, path=path)


def read_folder(
    spark: SparkSession, uri: str, schema: StructType | str, buckets: int | None = None
) -> DataFrame:
    """Read the output of ``write_folder``. Bucketed data joins on its key without a shuffle."""
    rows = spark.read.schema(schema).parquet(uri)
    if not buckets:
        return rows
    # Spark reads bucketing metadata only from its catalog.
    path = re.sub(r"['\\]", r"\\\g<0>", HadoopFolder(spark, uri).qualified(""))
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({rows.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({rows.columns[0]}) INTO {buckets:d} BUCKETS LOCATION '{path}'"
        )
        return spark.table(name)


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``rows`` once into a scratch table that survives executor loss, and read it back."""
    uri = new_scratch_uri(rows.sparkSession, purpose)
    rows.write.parquet(uri, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(uri)


@contextmanager
def scratch_table(
    rows: DataFrame,
    purpose: str,
    partition_by: str | None = None,
    buckets: int | None = None,
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the folder on exit, so no result may depend on it.

    Spark gets accurate size statistics from the files, so it can join a small batch to a large
    table without shuffling that table.
    """
    spark = rows.sparkSession
    scratch_uri = new_scratch_uri(spark, purpose)
    write_folder(rows, scratch_uri, partition_by, buckets)
    try:
        yield read_folder(spark, scratch_uri, rows.schema, buckets)
    finally:
        _get_file_system(spark, scratch_uri).delete(
            _hadoop_path(spark, scratch_uri), True
        )


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function that creates a ``scratch_table`` per call, all deleted on exit."""
    with ExitStack() as stack:
        yield lambda *args, **kwargs: stack.enter_context(
            scratch_table(*args, **kwargs)
        )
