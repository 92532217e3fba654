"""The current state of a shop: its input tables, overridden by any published versions."""

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import tables
from shelfrank.sources.files import Materializer, new_scratch_uri
from shelfrank.sources.store import Store
from shelfrank.sources.tables import Table, read_table

# Below this many lists per bucket, small-file overhead outweighs the shuffle savings.
MIN_LISTS_PER_BUCKET = 5_000


class Shop:
    """Provides jobs with the latest version of each table.

    If ``store_dir`` is omitted, the store is a new folder under ``spark.checkpoint.dir``, so the
    job starts from the inputs and leaves no state for later runs. With ``bare_events``, cart
    events require only the user_id and item_id columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        bare_events: bool = False,
    ):
        self.spark = spark
        self.event_table = tables.MINIMAL_EVENTS if bare_events else tables.EVENTS
        self.store = Store(spark, store_dir or new_scratch_uri(spark, "store"))
        self._data_dir = data_dir
        self._inputs: dict[str, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of a table, falling back to the input data."""
        if self.store.holds(table.name):
            return self.store.read(table.name)
        if table.name not in self._inputs:
            self._inputs[table.name] = read_table(self.spark, self._data_dir, table)
        return self._inputs[table.name]

    def reopened(self, before: str | None = None) -> "Shop":
        """Return a copy with the store reloaded, optionally as it was prior to step ``before``."""
        shop = copy(self)
        shop.store = Store(self.spark, self.store.folder.uri, before)
        return shop

    def sandbox(self) -> "Shop":
        """Return a shop that starts from the current tables but publishes to a scratch store."""
        shop = Shop(self.spark, self._data_dir)
        shop._inputs = self._inputs | {
            name: self.store.read(name) for name in self.store.tables()
        }
        return shop

    @cached_property
    def buckets(self) -> int | None:
        """The bucket count for round tables: one per shuffle partition, or None for small data."""
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            partitions
            if self.lists.count() >= partitions * MIN_LISTS_PER_BUCKET
            else None
        )

    def for_many_rounds(self, materializer: Materializer) -> "Shop":
        """Return the shop with its input customers bucketed once for all rounds, if applicable."""
        if not self.buckets or self.store.holds(tables.CUSTOMERS.name):
            return self
        shop = copy(self)
        customers = self.customers.repartition(tables.CUSTOMERS.key)
        bucketed = materializer(customers, "customers", buckets=self.buckets)
        shop._inputs = self._inputs | {tables.CUSTOMERS.name: bucketed}
        return shop

    def create_views(self, *wanted: Table) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for table in wanted:
            self.read(table).createOrReplaceTempView(table.name)

    @property
    def lists(self) -> DataFrame:
        """One ranked list per customer."""
        return self.read(tables.LISTS)

    @property
    def list_versions(self) -> DataFrame:
        """The most recently merged input list for each customer."""
        return self.store.read_or_empty(tables.LIST_VERSIONS)

    @property
    def events(self) -> DataFrame:
        """The cart events."""
        return self.read(self.event_table)

    @property
    def customers(self) -> DataFrame:
        """The features of each customer."""
        return self.read(tables.CUSTOMERS)

    @property
    def models(self) -> DataFrame:
        """The features and the model of each product."""
        return self.read(tables.MODELS)

    @property
    def catalog(self) -> DataFrame:
        """The updated product features from the catalog."""
        return self.read(tables.CATALOG)

    @property
    def requests(self) -> DataFrame:
        """The logged search, feed and ad requests."""
        return self.read(tables.REQUESTS)

    @property
    def purchases(self) -> DataFrame:
        """The line items of historical purchases."""
        return self.read(tables.PURCHASES)
