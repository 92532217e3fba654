"""Small synthetic test tables that cover edge cases and malformed rows."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sources import tables

_MODEL_DECIMAL_TYPE = pa.decimal128(10, 6)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "map<int,string>": pa.map_(pa.int32(), pa.string()),
    "array<decimal(10,6)>": pa.list_(_MODEL_DECIMAL_TYPE),
    "array<array<decimal(10,6)>>": pa.list_(pa.list_(_MODEL_DECIMAL_TYPE)),
}

# The logs span the default train/test split date and the start of US daylight saving time.
START_TIME = datetime(2025, 3, 7)
NAN, INF = float("nan"), float("inf")
CHANNELS = ["offline", "online"] * 3 + [" Online ", "OFFLINE", "phone", None]


def write_parquet_file(path, table, rows):
    """Write tuples as one Parquet file in the declared schema of ``table``."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows):
    """Write every input table to ``folder``; tables omitted from ``rows`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in tables.INPUT_TABLES:
        write_parquet_file(
            folder / f"{table.name}.parquet", table, rows.get(table.name, [])
        )
    return str(folder)


def fixed(cells):
    """Recursively convert numbers to the model table's six-place decimals, preserving nulls."""
    if cells is None:
        return None
    if np.isscalar(cells):
        return Decimal(f"{cells:.6f}")
    return [fixed(cell) for cell in cells]


def _generate_models(rng):
    def train_model(num_observations):
        x = np.array(
            [[rng.random() for _ in range(6)] for _ in range(num_observations)]
        )
        return np.eye(6) + x.T @ x, x[::3].sum(axis=0)

    asymmetric, duplicate_rows, last_row_zero = (
        train_model(5)[0].round(6) for _ in range(3)
    )
    asymmetric[0, 3] += 0.75
    duplicate_rows[4] = duplicate_rows[1]
    last_row_zero[5] = last_row_zero[:, 5] = 0
    ones = np.ones(6)
    return {
        **{f"P{n}": train_model(3 * n + 1) for n in range(8)},
        "untrained": (np.eye(6), np.zeros(6)),
        "untrained twin": (np.eye(6), np.zeros(6)),
        "untrained Ünïcode": (np.eye(6), np.zeros(6)),
        "untrained \U0001f6d2": (np.eye(6), np.zeros(6)),
        "untrained Ａ": (np.eye(6), np.zeros(6)),
        "": train_model(2),
        "nearly full": (np.eye(6) * 9999.9, ones * 4000),
        "all zeros": (np.zeros((6, 6)), ones),
        "last row zero": (last_row_zero, ones),
        "twin rows": (duplicate_rows, ones),
        "asymmetric": (asymmetric, ones),
        "indefinite": (np.diag([1, -2, 1, -3, 1, 1]), ones),
        "zero diagonal": (np.eye(6)[::-1], ones / 3),
        "no matrix": (None, ones),
        "no vector": (train_model(2)[0], None),
        "too small": (np.eye(5), ones),
        "ragged": ([ones] * 4 + [ones[:5], [*ones, 1.0]], ones),
        "null cell": (np.eye(6), [1.0, None, 1.0, 1.0, 1.0, 1.0]),
        "null row": ([ones] * 5 + [None], ones),
        "no cells": ([], []),
    }


def generate_edge_case_tables():
    """Generate rows for all nine tables. The guest account is a hot key (~1/3 of each log)."""
    rng = random.Random(11)
    models = _generate_models(rng)
    products = [*models, "new", "new without features", "unknown", None]
    customers = [f"c{n}" for n in range(16)]

    def random_features(count):
        edge_values = [None, NAN, INF, -INF, -0.25, 1.5, 0.0]
        return [
            rng.choice(edge_values) if rng.random() < 0.2 else rng.random()
            for _ in range(count)
        ]

    def random_ts():
        return START_TIME + timedelta(minutes=30 * rng.randrange(3 * 48))

    def random_customer():
        return (
            "guest"
            if rng.random() < 0.33
            else rng.choice([*customers, *edge_customers])
        )

    def random_ranking():
        entries = list(enumerate(rng.sample(products, rng.randrange(1, 14)), 1))
        return rng.sample(entries, len(entries))

    def random_model():
        return map(fixed, rng.choice([*models.values()]))

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 5

    rankings = {
        **{
            customer: random_ranking() for customer in [*customers, "guest", "idle", ""]
        },
        "everything": list(enumerate(products, 1)),
        "null map": None,
        "empty map": [],
        "gaps": [
            (40, "P1"),
            (0, "P2"),
            (7, None),
            (9, "P3"),
            (-3, "new"),
            (10, "all zeros"),
        ],
        "repeats": [
            (1, "P1"),
            (2, "P2"),
            (3, "P1"),
            (4, None),
            (5, None),
            (6, "P1"),
            (7, "P2"),
        ],
        "only nulls": [(1, None), (2, None)],
        "single": [(2, "P4")],
    }
    edge_customers = [
        *sorted(rankings.keys() - {*customers, "guest", "idle"}),
        None,
        " c1",
        "C1",
        "stranger",
    ]

    events = []
    for event_id in rng.sample(range(1000), 300):
        user, received_ts = random_customer(), random_ts()
        ranked = [product for _, product in rankings.get(user) or []]
        item = rng.choice(
            ranked if ranked and rng.random() < 0.8 else [*products, "p1", "junk " * 50]
        )
        lag = timedelta(
            seconds=rng.choice([0, 0, 5, 3600, 3601, -3600, -3601, 200_000])
        )
        event_ts = rng.choice([None, datetime(1970, 1, 1), *[received_ts - lag] * 12])
        events.append((event_id, user, item, event_ts, received_ts))
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    events.append((1000, "repeats", "P1", dst_gap_ts, dst_gap_ts))

    requests = []
    for request_id in range(90):
        candidates = rng.choices(products, k=rng.randrange(1, 9))
        shown = rng.choice([None, [], [None], *[candidates] * 12])
        clicked = rng.choice(
            [None, "not shown", *(shown or [])[:1] * 2, *(shown or [])]
        )
        surface = rng.choice(["search", "search", "feed", "ad", "Ad", None])
        slots = rng.choice([None, 0, -1, 1, 2, 3, 3, 10, 2**31 - 1])
        requests.append(
            (request_id, random_customer(), surface, slots, shown, clicked, random_ts())
        )

    lines = []
    for txn_id in range(60):
        for line_no in range(rng.randrange(1, 6)):
            if line_no == 0 or rng.random() < 0.1:
                customer_id = random_customer()
                channel = rng.choice(CHANNELS)
            quantity = rng.choice([None, -1, 1, 1, 2, 3])
            amount = rng.choice([None, *[Decimal(rng.randrange(-500, 9000)) / 100] * 8])
            product = rng.choice(products)
            lines.append(
                (
                    txn_id,
                    line_no,
                    customer_id,
                    product,
                    channel,
                    quantity,
                    amount,
                    START_TIME,
                )
            )

    def random_issued_ts():
        return START_TIME + timedelta(hours=12 * rng.randrange(6))

    stored_features = {
        code: [0.5, 0.25] if code.startswith("untrained") else random_features(2)
        for code in models
    }
    return {
        "user_product_rankings": list(rankings.items()),
        "add_to_cart_data": add_duplicates(events),
        "user_features": [
            (c, *random_features(4)) for c in [*rankings, "no list"] if c != "c3"
        ],
        "product_matrices": [
            *(
                (code, *stored_features[code], *map(fixed, model))
                for code, model in models.items()
            ),
            ("never listed", 0.1, 0.2, None, None),
        ],
        "product_features": [
            *(
                (code, *rng.choice([stored_features[code], random_features(2)]))
                for code in list(models)[2:]
            ),
            ("new", 0.3, 0.9),
            ("new without features", NAN, None),
            ("new and never listed", 0.1, 0.1),
        ],
        "ranking_updates": add_duplicates(
            [
                (
                    n,
                    random_customer(),
                    rng.choice([None, [], *[random_ranking()] * 6]),
                    random_issued_ts(),
                )
                for n in rng.sample(range(100), 36)
            ]
            + [
                (100, None, random_ranking(), START_TIME),
                (101, "newcomer", random_ranking(), START_TIME),
            ]
        ),
        "weight_updates": add_duplicates(
            [
                (
                    n,
                    rng.choice([*products[::2], None]),
                    *random_model(),
                    random_issued_ts(),
                )
                for n in rng.sample(range(100), 30)
            ]
        ),
        "slot_requests": add_duplicates(requests),
        "purchase_lines": add_duplicates(lines),
    }
