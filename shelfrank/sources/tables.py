"""Input table schemas and a reader that validates data against them."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_PREFIX = "catalog:"


class InvalidTableError(ValueError):
    """Raised when a table violates its definition in a way that no job can recover from."""


@dataclass(frozen=True)
class Table:
    """A table's name and the Spark SQL type of each column. The first column is the key."""

    name: str
    columns: dict[str, str]

    @property
    def key(self) -> str:
        """The name of the first column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        null_exprs = (
            f"cast(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def check(self, actual_types: dict[str, str]) -> None:
        """Raise ``InvalidTableError`` if a declared column is missing or has the wrong type.

        Spark would fill a missing column with nulls, which would be mistaken for missing features
        or unmatched events.
        """
        for name, expected_type in self.columns.items():
            if name not in actual_types:
                raise InvalidTableError(f"{self.name} lacks the column {name}")
            if actual_types[name] != expected_type:
                raise InvalidTableError(
                    f"{self.name}.{name} is {actual_types[name]}, expected {expected_type}"
                )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in order, and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


# Feature columns, in context vector order.
CUSTOMER_FEATURES = (
    "norm_offline_transactions",
    "norm_offline_atv",
    "norm_online_transactions",
    "norm_online_atv",
)
PRODUCT_FEATURES = ("norm_global_popularity", "norm_co_occurrence")

_RANKED_LIST_TYPE = "map<int,string>"
_DECIMAL_MODEL_COLUMNS = {
    "a_i": "array<array<decimal(10,6)>>",
    "b_i": "array<decimal(10,6)>",
}

LISTS = Table(
    "user_product_rankings",
    {"customer_id": "string", "product_rankings": _RANKED_LIST_TYPE},
)
EVENTS = Table(
    "add_to_cart_data",
    {
        "event_id": "bigint",
        "user_id": "string",
        "item_id": "string",
        "event_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
    },
)
# The only event columns needed for training with the sum rule.
MINIMAL_EVENTS = Table(EVENTS.name, {"user_id": "string", "item_id": "string"})
CUSTOMERS = Table(
    "user_features",
    {"customer_id": "string", **dict.fromkeys(CUSTOMER_FEATURES, "double")},
)
CATALOG = Table(
    "product_features",
    {"product_code": "string", **dict.fromkeys(PRODUCT_FEATURES, "double")},
)
MODELS = Table("product_matrices", {**CATALOG.columns, **_DECIMAL_MODEL_COLUMNS})
LIST_UPDATES = Table(
    "ranking_updates",
    {
        "update_id": "bigint",
        "customer_id": "string",
        "new_product_rankings": _RANKED_LIST_TYPE,
        "issued_ts": "timestamp_ntz",
    },
)
MODEL_UPDATES = Table(
    "weight_updates",
    {
        "update_id": "bigint",
        "product_code": "string",
        **_DECIMAL_MODEL_COLUMNS,
        "issued_ts": "timestamp_ntz",
    },
)
REQUESTS = Table(
    "slot_requests",
    {
        "request_id": "bigint",
        "customer_id": "string",
        "surface": "string",
        "slot_count": "int",
        "candidates": "array<string>",
        "clicked_item": "string",
        "request_ts": "timestamp_ntz",
    },
)
PURCHASES = Table(
    "purchase_lines",
    {
        "transaction_id": "bigint",
        "line_no": "int",
        "customer_id": "string",
        "product_code": "string",
        "sales_channel": "string",
        "quantity": "int",
        "amount": "decimal(12,2)",
        "purchased_ts": "timestamp_ntz",
    },
)

# Tracks the last list update merged for each customer, by either the batch job or the stream.
LIST_VERSIONS = Table(
    "list_versions",
    {"customer_id": "string", "issued_ts": "timestamp_ntz", "update_id": "bigint"},
)

INPUT_TABLES = (
    LISTS,
    EVENTS,
    CUSTOMERS,
    MODELS,
    CATALOG,
    LIST_UPDATES,
    MODEL_UPDATES,
    REQUESTS,
    PURCHASES,
)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema.

    ``data_dir`` is a directory containing ``<name>.parquet``, or ``catalog:<namespace>`` for
    tables or views in a Spark catalog.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table.name}")
        table.check(dict(df.dtypes))
        return df.select(*table.columns)
    path = f"{data_dir}/{table.name}.parquet"
    # Parquet stores timezone-aware timestamps in UTC, and this project treats timestamp_ntz as UTC.
    compatible_types = {"timestamp": "timestamp_ntz"}
    file_dtypes = spark.read.parquet(path).dtypes
    table.check(
        {name: compatible_types.get(dtype, dtype) for name, dtype in file_dtypes}
    )
    return spark.read.schema(table.schema).parquet(path)


def with_row_id(source_df: DataFrame) -> DataFrame:
    """Add ``row_id``, a hash of each row's source file name and row index.

    The ID distinguishes exact duplicates and is stable across task retries. It is only used to
    balance tasks, so a source without file metadata, such as a view, is returned unchanged.
    """
    try:
        metadata = source_df.metadataColumn("_metadata")
        return source_df.withColumn(
            "row_id", F.xxhash64(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return source_df


def get_row_id_columns(df: DataFrame) -> list[str]:
    """Return ``["row_id"]`` if the column is present, otherwise an empty list."""
    return ["row_id"] if "row_id" in df.columns else []
