"""Synthetic text generation and brute-force reference helpers for the tests."""

import random
import re
from itertools import accumulate, product

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba do fi gu ka le mo né pi ra su ti vö".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_no row_key id key block shard count size text_hash kept lines words host component"
).split()


class TextGenerator(random.Random):
    """Generates text with Zipf-distributed words, deterministically for a given seed."""

    def words(self, count):
        return self.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(VOCABULARY)
        return " ".join(words)


def table(spark, rows, **column_types):
    """Create a DataFrame with three partitions. The columns default to doc_id and text."""
    column_types = column_types or {"doc_id": pa.int64(), "text": pa.string()}
    columns = [[row[i] for row in rows] for i in range(len(column_types))]
    return spark.createDataFrame(
        pa.table(columns, schema=pa.schema(column_types))
    ).repartition(3)


def with_conflicting_columns(df, *extra_columns):
    new_columns = [
        name
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
        if name not in df.columns
    ]
    return df.selectExpr(
        "*", *(f"'own {name}' AS {name}" for name in new_columns), "7 AS `a.b c`"
    )


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def reference_connected_components(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
