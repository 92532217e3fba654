"""In-memory shop with a naive reference implementation of scoring and learning.

Shares no code or optimizations with the library: examinations are processed one at a time, and
each customer-product pair is scored with its own matrix inversion.
"""

import math
from collections import defaultdict
from datetime import datetime
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

CUSTOMER_COLUMNS = [
    f"norm_{channel}_{measure}"
    for channel in ("offline", "online")
    for measure in ("transactions", "atv")
]
PRODUCT_COLUMNS = ["norm_global_popularity", "norm_co_occurrence"]
TEST_DAYS_START = datetime(2025, 3, 8)


class Examination(NamedTuple):
    """One examination of a list entry."""

    event: dict
    customer: str | None
    click_position: int
    position: int
    product: str | None
    reward: int


def mean(values):
    values = list(values)
    return fmean(values) if values else None


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def distinct(rows, *key_columns):
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def get_latest_updates(updates, key):
    ordered = sorted(updates, key=lambda row: (row["issued_ts"], row["update_id"]))
    return {row[key]: row for row in ordered if row[key] is not None}


def is_complete(row):
    a, b = row["a_i"], row["b_i"]
    if a is None or len(a) != 6:
        return False
    return all(
        vector is not None and len(vector) == 6 and None not in vector
        for vector in [*a, b]
    )


def default_model(size=6):
    return np.eye(size), np.zeros(size)


def is_untrained(model):
    return (model[0] == np.eye(6)).all() and not model[1].any()


def inverse_or_zeros(a):
    """Return the inverse of the matrix, or zeros if it is singular."""
    return (
        np.linalg.inv(a)
        if np.linalg.matrix_rank(a, rtol=1e-12) == len(a)
        else np.zeros_like(a)
    )


def theta(model):
    return inverse_or_zeros(model[0]) @ model[1]


def first_position(entries, item):
    positions = (
        pos for pos, product in entries or [] if item is not None and product == item
    )
    return min(positions, default=None)


def score_sort_key(score, product, *tiebreakers):
    return (-round(score, 9), product is None, product or "", *tiebreakers)


def flatten_models(models, *, places=None, extra=lambda code: ()):
    def maybe_round(value):
        return value if places is None else round(value, places)

    return [
        (
            code,
            dim + 1,
            *map(maybe_round, a[dim].tolist()),
            maybe_round(float(b[dim])),
            *extra(code),
        )
        for code, (a, b) in models.items()
        for dim in range(6)
    ]


def min_max_scale(features):
    if not features:
        return {}
    matrix = np.array(list(features.values()), dtype=float)
    span = np.ptp(matrix, axis=0)
    return dict(
        zip(
            features,
            (matrix - matrix.min(axis=0)) / np.where(span, span, 1),
            strict=True,
        )
    )


class ReferenceShop:
    """In-memory tables of one data directory, with the reference logic shared by all jobs."""

    def __init__(self, data_dir):
        def read_rows(name):
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self.lists = {
            row["customer_id"]: row["product_rankings"]
            and sorted(row["product_rankings"])
            for row in read_rows("user_product_rankings")
        }
        self.events = read_rows("add_to_cart_data")
        self.customers = {row["customer_id"]: row for row in read_rows("user_features")}
        self.products = {
            row["product_code"]: row for row in read_rows("product_matrices")
        }
        self.catalog = {
            row["product_code"]: row for row in read_rows("product_features")
        }
        self.list_updates = read_rows("ranking_updates")
        self.model_updates = read_rows("weight_updates")
        self.requests = distinct(read_rows("slot_requests"), "request_id")
        self.lines = distinct(read_rows("purchase_lines"), "transaction_id", "line_no")
        self.models = {
            code: (
                (np.array(row["a_i"], dtype=float), np.array(row["b_i"], dtype=float))
                if is_complete(row)
                else default_model()
            )
            for code, row in self.products.items()
        }
        self.users = {event["user_id"] for event in self.events}
        for user_events in group_by_key(
            self.events, lambda event: event["user_id"]
        ).values():
            user_events.sort(
                key=lambda e: (e["event_ts"] or datetime.max, e["event_id"])
            )
            for sequence, event in enumerate(user_events, 1):
                event["sequence"] = sequence

    def context(self, customer, product, products=None):
        customer_row = self.customers.get(customer, {})
        product_row = (products or self.products).get(product, {})
        values = [
            *map(customer_row.get, CUSTOMER_COLUMNS),
            *map(product_row.get, PRODUCT_COLUMNS),
        ]
        return np.array([finite_or_none(value) or 0.0 for value in values])

    def parts(self, customer, product, models=None):
        """Return the expected reward and uncertainty for a customer-product pair."""
        a, b = (models or self.models).get(product, default_model())
        x = self.context(customer, product)
        a_inverse = inverse_or_zeros(a)
        return float(x @ a_inverse @ b), math.sqrt(max(0.0, x @ a_inverse @ x))

    def score(self, customer, product, models=None, alpha=1.0):
        expected_reward, uncertainty = self.parts(customer, product, models)
        return expected_reward + alpha * uncertainty

    def ordered(self, customer, products, models=None, alpha=1.0):
        """Return (score, product) for each distinct non-null product, highest score first."""
        scored = [
            (self.score(customer, p, models, alpha), p)
            for p in set(products or []) - {None}
        ]
        return sorted(scored, key=lambda pair: score_sort_key(*pair))

    def moves(self, customer, entries, models=None, alpha=1.0):
        """Rerank the entries and return (new position, score, product, old position) for each."""
        scored = [
            (self.score(customer, p, models, alpha), p, pos) for pos, p in entries or []
        ]
        return [
            (rank, *s)
            for rank, s in enumerate(
                sorted(scored, key=lambda s: score_sort_key(*s)), 1
            )
        ]

    def reranked(self, lists, users, models=None, alpha=1.0):
        return {
            customer: (
                [
                    (rank, p)
                    for rank, _, p, _ in self.moves(customer, entries, models, alpha)
                ]
                if entries and customer in users
                else entries
            )
            for customer, entries in lists.items()
        }

    def entries(self, lists=None):
        return [
            (c, pos, p)
            for c, entries in (lists or self.lists).items()
            for pos, p in entries or []
        ]

    def looks(self, lists=None, events=None):
        examinations = []
        for event in self.events if events is None else events:
            entries = (lists or self.lists).get(event["user_id"]) or []
            for click_position, clicked in entries:
                if clicked is not None and clicked == event["item_id"]:
                    examinations += [
                        Examination(
                            event,
                            event["user_id"],
                            click_position,
                            pos,
                            p,
                            int(p == clicked),
                        )
                        for pos, p in entries
                        if pos <= click_position
                    ]
        return examinations

    def request_looks(self, requests):
        examinations = []
        for request in requests:
            shown, clicked = request["candidates"] or [], request["clicked_item"]
            if clicked is not None and clicked in shown:
                depth = shown.index(clicked) + 1
                examinations += [
                    Examination(
                        request,
                        request["customer_id"],
                        depth,
                        pos,
                        p,
                        int(pos == depth),
                    )
                    for pos, p in enumerate(shown[:depth], 1)
                ]
        return examinations

    def learned(self, examinations, models=None, products=None):
        models = dict(self.models if models is None else models)
        for examination in examinations:
            if examination.product in models:
                x = self.context(examination.customer, examination.product, products)
                a, b = models[examination.product]
                models[examination.product] = (
                    a + np.outer(x, x),
                    b + examination.reward * x,
                )
        return models

    def days(self):
        return sorted(
            group_by_key(self.events, lambda event: event["received_ts"].date()).items()
        )

    def split(self):
        train = [
            event for event in self.events if event["received_ts"] < TEST_DAYS_START
        ]
        return train, [
            event for event in self.events if event["received_ts"] >= TEST_DAYS_START
        ]

    def learn_and_rerank(self, batches):
        lists, models = self.lists, self.models
        for events in batches:
            models = self.learned(self.looks(lists, events), models)
            lists = self.reranked(lists, {event["user_id"] for event in events}, models)
        return lists


def filter_clicked(examinations):
    return [e for e in examinations if e.position == e.click_position]
