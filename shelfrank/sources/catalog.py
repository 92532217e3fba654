"""Register published tables in a Spark catalog, for SQL users and serving systems."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfrank.sources.store import Store


class ExternalTables:
    """External tables in one namespace, backed by the folders of a store.

    ``names`` maps each catalog table name to a store table published as a full snapshot. A table's
    location is switched in a single catalog operation, only after the new folder is fully written.
    """

    def __init__(self, store: Store, namespace: str, names: Mapping[str, str]):
        if not re.fullmatch(r"\w+(\.\w+)?", namespace):
            raise ValueError(f"{namespace!r} is not the name of a namespace")
        self._spark = store.spark
        self._store = store
        self._names = names
        self.namespace = namespace
        location = self._place("names")
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.table(f"{self.namespace}.{name}")

    def update(self, *names: str) -> None:
        """Point the named tables at their latest published snapshots, creating them if needed."""
        for name in names:
            table = f"{self.namespace}.{name}"
            store_table = self._names[name]
            location = self._place(self._store.location(store_table))
            if self._spark.catalog.tableExists(table):
                self._spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            else:
                schema = self._store.read(store_table).schema.toDDL()
                self._spark.sql(
                    f"CREATE TABLE {table} ({schema}) USING parquet LOCATION {location}"
                )

    def _place(self, folder: str) -> str:
        """Return a folder's absolute URI as a SQL literal; catalogs misresolve relative paths."""
        uri = self._store.folder.qualified(folder)
        return "'" + uri.replace("\\", "\\\\").replace("'", "\\'") + "'"
