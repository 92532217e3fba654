"""Brute-force reference implementations that compute the expected output of every job."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, groupby

import numpy as np

from tests.support.plain_shop import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    TEST_DAYS_START,
    ReferenceShop,
    score_sort_key,
    distinct,
    finite_or_none,
    first_position,
    flatten_models,
    group_by_key,
    inverse_or_zeros,
    is_complete,
    is_untrained,
    filter_clicked,
    mean,
    get_latest_updates,
    safe_divide,
    min_max_scale,
    default_model,
    theta,
)


def time_bucket(timestamp, hours):
    return (timestamp - datetime(1970, 1, 1)) // timedelta(hours=hours)


class ExpectedResults(ReferenceShop):
    """One method per job, returning its expected rows as tuples."""

    # UCB exploration coefficient used in a round.
    alpha = 1.0

    def _round(self):
        rankings = self.reranked(self.lists, self.users, alpha=self.alpha)
        return rankings, self.looks(rankings)

    def _improvements(self, rankings):
        pairs = {(event["user_id"], event["item_id"]) for event in self.events}
        return [
            (
                item,
                first_position(self.lists[user], item)
                - first_position(rankings[user], item),
            )
            for user, item in pairs
            if first_position(self.lists.get(user), item) is not None
        ]

    def run_round(self):
        return flatten_models(self.learned(self._round()[1]), places=6)

    def round_resume(self):
        models = self.learned(self._round()[1])
        return [
            (code, a.round(6).trace(), b.round(6).sum())
            for code, (a, b) in models.items()
        ]

    def round_report(self):
        rankings, observations = self._round()
        gains = self._improvements(rankings)
        return [
            (
                len(observations),
                sum(obs.reward for obs in observations),
                safe_divide(100 * len(filter_clicked(observations)), len(observations)),
                mean(obs.position for obs in filter_clicked(observations)),
                mean(gain for _, gain in gains),
                len({item for item, gain in gains if gain > 0}),
            )
        ]

    def round_stage_counts(self):
        _, observations = self._round()
        scored = [entry for entry in self.entries() if entry[0] in self.users]
        return [
            (
                len({customer for customer, _, _ in scored}),
                len(scored),
                len({product for _, _, product in scored} - {None}),
                len(self.users & self.customers.keys()),
                len(self.products),
                len(self.events),
                len(filter_clicked(observations)),
                len(observations),
                len({obs.product for obs in observations} & self.products.keys()),
            )
        ]

    def validate_rankings(self):
        return [
            (
                len(self.lists),
                mean(len(e) for e in self.lists.values() if e is not None),
            )
        ]

    def _rounds(self, batches):
        rankings, models = self.lists, self.models
        for events in batches:
            prev, rankings = rankings, self.reranked(
                rankings, {e["user_id"] for e in events}, models
            )
            observations = self.looks(rankings, events)
            models = self.learned(observations, models)
            num_changed = sum(
                [p for _, p in prev[c] or []] != [p for _, p in rankings[c] or []]
                for c in rankings
            )
            yield num_changed, observations

    def backfill_daily_rounds(self):
        days = dict(self.days())
        return [
            (
                day,
                len(observations),
                mean(obs.position for obs in filter_clicked(observations)),
            )
            for day, (_, observations) in zip(
                days, self._rounds(days.values()), strict=True
            )
        ]

    def repeated_rounds_stability(self):
        rounds = enumerate(self._rounds([self.events] * 5), 1)
        return [
            (n, num_changed, len(observations))
            for n, (num_changed, observations) in rounds
        ]

    def rerank_and_store(self):
        rankings = self.reranked(self.lists, self.users)
        return [(*entry, entry[0] in self.users) for entry in self.entries(rankings)]

    def context_vectors(self):
        return [
            (c, pos, p, *self.context(c, p), c in self.customers, p in self.products)
            for c, pos, p in self.entries()
            if c in self.users
        ]

    def ucb_scores(self):
        return [
            (c, pos, p, *self.parts(c, p), self.score(c, p))
            for c, pos, p in self.entries()
        ]

    def _candidates(self, alpha=1.0):
        for customer, entries in self.lists.items():
            if ranked := self.ordered(
                customer, [p for _, p in entries or []], alpha=alpha
            ):
                yield customer, ranked

    def top_slots(self):
        return [
            (customer, slot, product, score)
            for customer, ranked in self._candidates()
            for slot, (score, product) in enumerate(ranked[:3], 1)
        ]

    def list_page(self):
        pages = {
            c: [e for e in entries or [] if 6 <= e[0] <= 10]
            for c, entries in self.lists.items()
        }
        return [
            (c, [pos for pos, _ in page], [p for _, p in page])
            for c, page in pages.items()
        ]

    def learn_then_rerank(self):
        models = self.learned(self.looks())
        return [
            (customer, new_pos, product, score)
            for customer in self.users & self.lists.keys()
            for new_pos, score, product, _ in self.moves(
                customer, self.lists[customer], models
            )
        ]

    def rerank_cold_start(self):
        models = dict.fromkeys(self.products, default_model())
        return [
            (customer, old_pos, product, new_pos, score)
            for customer, entries in self.lists.items()
            for new_pos, score, product, old_pos in self.moves(
                customer, entries, models
            )
        ]

    def learn_and_store(self):
        counts = Counter(obs.product for obs in self.looks())
        return flatten_models(
            self.learned(self.looks()), places=6, extra=lambda code: [counts[code]]
        )

    def learn_last_update(self):
        latest_observations = [
            max(
                group,
                key=lambda o: (
                    o.event["sequence"],
                    o.customer,
                    o.click_position,
                    o.position,
                ),
            )
            for group in group_by_key(self.looks(), lambda obs: obs.product).values()
        ]
        return flatten_models(self.learned(latest_observations), places=6)

    def learn_with_new_products(self):
        examined = {obs.product for obs in self.looks()} - {None}
        models = {code: self.models.get(code, default_model()) for code in examined}
        trained = self.learned(self.looks(), models, self.catalog | self.products)
        return flatten_models(trained, extra=lambda code: [code not in self.products])

    def export_models_decimal(self):
        rows = []
        for code, (a, b) in self.learned(self.looks()).items():
            a, b = a.round(6), b.round(6)
            fits = bool(max(abs(a).max(), abs(b).max()) < 10_000)
            rows.append(
                (code, fits, a.tolist() if fits else None, b.tolist() if fits else None)
            )
        return rows

    def retrain_from_history(self):
        counts = Counter(obs.product for obs in self.looks())
        models = self.learned(
            self.looks(), dict.fromkeys(self.products, default_model())
        )
        return [(code, counts[code], *theta(model)) for code, model in models.items()]

    def _pooled(self):
        a, b = default_model()
        for obs in self.looks():
            x = self.context(obs.customer, obs.product)
            a, b = a + np.outer(x, x), b + obs.reward * x
        return a, b

    def pooled_cold_start_model(self):
        a, b = self._pooled()
        return list(
            zip(
                range(1, 7),
                theta((a, b)),
                np.sqrt(inverse_or_zeros(a).diagonal()),
                strict=True,
            )
        )

    def seed_untrained_models(self):
        untrained = {code for code, model in self.models.items() if is_untrained(model)}
        seeded = dict.fromkeys(untrained, (np.eye(6), theta(self._pooled())))
        return flatten_models(
            self.models | seeded, extra=lambda code: [code in untrained]
        )

    def click_sequences(self):
        return [
            (e["event_id"], e["user_id"], e["item_id"], e["sequence"])
            for e in self.events
        ]

    def click_positions(self):
        rows = []
        for e in self.events:
            pos = first_position(self.lists.get(e["user_id"]), e["item_id"])
            rows.append(
                (e["event_id"], e["user_id"], e["item_id"], -1 if pos is None else pos)
            )
        return rows

    def _as_shown(self):
        updates = group_by_key(self.list_updates, lambda update: update["customer_id"])
        for event in distinct(self.events, "event_id"):
            user, event_time = (
                event["user_id"],
                event["event_ts"] or event["received_ts"],
            )
            prior_updates = [
                update for update in updates[user] if update["issued_ts"] <= event_time
            ]
            if update := get_latest_updates(prior_updates, "customer_id").get(user):
                yield event, update["update_id"], update["new_product_rankings"]
            else:
                yield event, None, self.lists.get(user)

    def click_positions_as_shown(self):
        rows = []
        for event, update_id, entries in self._as_shown():
            pos = first_position(entries, event["item_id"])
            rows.append((event["event_id"], update_id, -1 if pos is None else pos))
        return rows

    def learn_as_shown(self):
        observations = [
            obs
            for event, _, entries in self._as_shown()
            for obs in self.looks({event["user_id"]: entries}, [event])
        ]
        counts = Counter(obs.product for obs in observations)
        return flatten_models(
            self.learned(observations), places=6, extra=lambda code: [counts[code]]
        )

    def cascade_rewards(self):
        return [
            (o.customer, o.event["sequence"], o.event["item_id"], *o[2:])
            for o in self.looks()
        ]

    def pair_exposure_counts(self):
        by_pair = group_by_key(self.looks(), lambda obs: (obs.customer, obs.product))
        return [
            (customer, product, len(group), sum(obs.reward for obs in group))
            for (customer, product), group in by_pair.items()
            if product is not None
        ]

    def reward_histogram(self):
        return list(Counter(obs.reward for obs in self.looks()).items())

    def click_match_rate(self):
        def classify_event(event):
            if event["user_id"] is None or event["item_id"] is None:
                return 0
            if not self.lists.get(event["user_id"]):
                return 1
            pos = first_position(self.lists[event["user_id"]], event["item_id"])
            return 2 if pos is None else 3

        rows = []
        for day, events in self.days():
            counts = Counter(map(classify_event, events))
            rows.append(
                (
                    day,
                    len(events),
                    *(counts[n] for n in range(4)),
                    counts[3] / len(events),
                )
            )
        return rows

    def position_click_curve(self):
        total_clicks = len(filter_clicked(self.looks()))
        return [
            (
                pos,
                len(group),
                len(filter_clicked(group)),
                100 * len(filter_clicked(group)) / len(group),
                len(group) / total_clicks,
            )
            for pos, group in group_by_key(
                self.looks(), lambda obs: obs.position
            ).items()
        ]

    def product_click_rates(self):
        by_product = group_by_key(self.looks(), lambda obs: obs.product)
        unmatched_counts = Counter(
            event["item_id"]
            for event in self.events
            if first_position(self.lists.get(event["user_id"]), event["item_id"])
            is None
        )
        rows = []
        for code in (by_product.keys() | unmatched_counts.keys()) - {None}:
            group, clicks = by_product[code], filter_clicked(by_product[code])
            ctr = safe_divide(100 * len(clicks), len(group))
            mean_pos = mean(obs.position for obs in clicks)
            rows.append(
                (code, len(group), len(clicks), ctr, mean_pos, unmatched_counts[code])
            )
        return rows

    def initialize_models(self):
        def get_outcome(code):
            if code not in self.products:
                return ["inserted"]
            return ["kept" if is_complete(self.products[code]) else "reset"]

        return flatten_models(
            dict.fromkeys(self.catalog, default_model()) | self.models,
            extra=get_outcome,
        )

    def model_coefficients(self):
        rows = []
        for code, model in self.models.items():
            is_singular = not inverse_or_zeros(model[0]).any()
            status = "ok" if is_complete(self.products[code]) else "prior"
            status = "singular" if is_singular else status
            a_inv = [[None] * 6] * 6 if is_singular else inverse_or_zeros(model[0])
            rows += [
                (code, dim + 1, status, theta(model)[dim], *a_inv[dim])
                for dim in range(6)
            ]
        return rows

    def _upserted(self):
        merged = {
            customer: ("kept", None, entries)
            for customer, entries in self.lists.items()
        }
        for customer, update in get_latest_updates(
            self.list_updates, "customer_id"
        ).items():
            entries = update["new_product_rankings"] and sorted(
                update["new_product_rankings"]
            )
            outcome = "replaced" if customer in self.lists else "inserted"
            merged[customer] = outcome, update["update_id"], entries
        return merged

    def upsert_rankings(self):
        return [
            (
                customer,
                outcome,
                update_id,
                entries and list(dict(entries)),
                entries and [p for _, p in entries],
            )
            for customer, (outcome, update_id, entries) in self._upserted().items()
        ]

    def merge_weight_updates(self):
        latest_updates = get_latest_updates(self.model_updates, "product_code")
        rows = {
            code: latest_updates.get(code, row) for code, row in self.products.items()
        }
        return [
            (code, row.get("update_id"), row["a_i"], row["b_i"])
            for code, row in rows.items()
        ]

    def refresh_product_features(self):
        rows = []
        for code, row in self.products.items():
            old = [finite_or_none(row[name]) for name in PRODUCT_COLUMNS]
            new = [
                finite_or_none(self.catalog.get(code, row)[name])
                for name in PRODUCT_COLUMNS
            ]
            rows.append((code, *new, new != old))
        return rows

    def repair_lists(self):
        rows = []
        for customer, entries in self.lists.items():
            listed = [product for _, product in entries or []]
            non_null = [product for product in listed if product is not None]
            known = [
                code
                for code in non_null
                if code in self.products or code in self.catalog
            ]
            deduped = list(dict.fromkeys(known))
            drop_counts = (
                len(listed) - len(non_null),
                len(non_null) - len(known),
                len(known) - len(deduped),
            )
            rows.append((customer, deduped, *drop_counts))
        return rows

    def _channel_lines(self):
        lines = [
            line | {"channel": (line["sales_channel"] or "").strip(" ").lower()}
            for line in self.lines
            if line["customer_id"] is not None
        ]
        return [line for line in lines if line["channel"] in ("offline", "online")]

    @staticmethod
    def _customer_features(lines):
        features = defaultdict(list)
        for customer, group in group_by_key(
            lines, lambda line: line["customer_id"]
        ).items():
            for channel in ("offline", "online"):
                channel_lines = [line for line in group if line["channel"] == channel]
                txn_count = len({line["transaction_id"] for line in channel_lines})
                total_spend = sum(
                    line["amount"] or Decimal(0) for line in channel_lines
                )
                features[customer] += [
                    txn_count,
                    safe_divide(total_spend, txn_count) or 0,
                ]
        return min_max_scale(features)

    @staticmethod
    def _product_features(lines):
        features = defaultdict(lambda: np.zeros(2))
        for txn_lines in group_by_key(
            lines, lambda line: line["transaction_id"]
        ).values():
            basket = {line["product_code"] for line in txn_lines} - {None}
            for code in basket:
                features[code] += 1, len(basket - {code})
        return min_max_scale(features)

    def build_user_features(self):
        return [
            (c, *values)
            for c, values in self._customer_features(self._channel_lines()).items()
        ]

    def build_product_features(self):
        return [
            (code, *values)
            for code, values in self._product_features(self.lines).items()
        ]

    def build_initial_lists(self):
        units = defaultdict(Counter)
        for line in self.lines:
            if line["customer_id"] is not None and line["product_code"] is not None:
                units[line["customer_id"]][line["product_code"]] += (
                    line["quantity"] or 0
                )
        return [
            (customer, pos, *entry)
            for customer, totals in units.items()
            for pos, entry in enumerate(
                sorted(totals.items(), key=lambda kv: (-kv[1], kv[0])), 1
            )
        ]

    def bootstrap_from_purchases(self):
        lines = [
            line for line in self._channel_lines() if line["product_code"] is not None
        ]
        user_features = self._customer_features(lines)
        item_features = self._product_features(lines)
        rows = []
        for customer, group in group_by_key(
            lines, lambda line: line["customer_id"]
        ).items():
            codes = {line["product_code"] for line in group}
            scores = [
                (math.hypot(*user_features[customer], *item_features[p]), p)
                for p in codes
            ]
            scores.sort(key=lambda pair: score_sort_key(*pair))
            rows += [
                (customer, pos, code, score)
                for pos, (score, code) in enumerate(scores, 1)
            ]
        return rows

    def _answer(self, request):
        ranked = self.ordered(request["customer_id"], request["candidates"])
        return ranked[: max(request["slot_count"] or 0, 0)]

    def search_rerank(self):
        return [
            (
                r["request_id"],
                new_pos,
                product,
                r["candidates"].index(product) + 1,
                score,
            )
            for r in self.requests
            if r["surface"] == "search"
            for ranked in [self.ordered(r["customer_id"], r["candidates"])]
            for new_pos, (score, product) in enumerate(ranked, 1)
        ]

    def ad_slot_selection(self):
        return [
            (request["request_id"], slot, product, score)
            for request in self.requests
            if request["surface"] in ("ad", "feed")
            for slot, (score, product) in enumerate(self._answer(request), 1)
        ]

    def learn_from_requests(self):
        observations = self.request_looks(self.requests)
        examined = {obs.product for obs in observations}
        return flatten_models(
            {
                p: model
                for p, model in self.learned(observations).items()
                if p in examined
            }
        )

    def engagement_model(self):
        train_requests = [r for r in self.requests if r["request_ts"] < TEST_DAYS_START]
        models = self.learned(self.request_looks(train_requests))
        return [
            (
                request["request_id"],
                product,
                *self.parts(request["customer_id"], product, models),
            )
            for request in self.requests
            if request["request_ts"] >= TEST_DAYS_START
            for product in set(request["candidates"] or []) - {None}
        ]

    def replay_policy_value(self):
        rows = []
        for alpha in (0.0, 0.25, 1.0, 2.0):
            decisions = matches = clicks = 0
            for request in self.requests:
                if ranked := self.ordered(
                    request["customer_id"], request["candidates"], alpha=alpha
                ):
                    decisions += 1
                    matches += ranked[0][1] == request["candidates"][0]
                    clicks += (
                        ranked[0][1]
                        == request["candidates"][0]
                        == request["clicked_item"]
                    )
            rows.append(
                (alpha, decisions, matches, clicks, safe_divide(100 * clicks, matches))
            )
        return rows

    @staticmethod
    def _click_places(rankings, events):
        positions = (
            first_position(rankings.get(e["user_id"]), e["item_id"]) for e in events
        )
        return [pos for pos in positions if pos is not None]

    def alpha_sweep(self):
        rows = []
        for alpha in (0.0, 0.25, 0.5, 1.0, 2.0):
            moves = {
                c: self.moves(c, entries, alpha=alpha)
                for c, entries in self.lists.items()
            }
            rankings = {
                c: [(pos, p) for pos, _, p, _ in group] for c, group in moves.items()
            }
            mean_shift = mean(
                abs(new - old) for group in moves.values() for new, _, _, old in group
            )
            top_products = {
                entries[0][1] for entries in rankings.values() if entries
            } - {None}
            rows.append(
                (
                    alpha,
                    mean_shift,
                    len(top_products),
                    mean(self._click_places(rankings, self.events)),
                )
            )
        return rows

    def top_pick_explanation(self):
        rows = []
        for customer, ranked in self._candidates():
            top = ranked[0][1]
            runner_up = ranked[1][1] if len(ranked) > 1 else None
            contributions = theta(self.models.get(top, default_model())) * self.context(
                customer, top
            )
            rows.append(
                (customer, top, runner_up, *contributions, self.parts(customer, top)[1])
            )
        return rows

    def exploration_picks(self):
        top_picks = [
            (ucb[0][1], greedy[0][1])
            for (_, ucb), (_, greedy) in zip(
                self._candidates(), self._candidates(0.0), strict=True
            )
        ]
        ucb_counts = Counter(p for p, _ in top_picks)
        greedy_counts = Counter(p for _, p in top_picks)
        ucb_only = Counter(ucb for ucb, greedy in top_picks if ucb != greedy)
        return [
            (p, ucb_counts[p], greedy_counts[p], ucb_only[p])
            for p in ucb_counts + greedy_counts
        ]

    def exploration_regret(self):
        def click_prob(rewards):
            return 1 - math.prod(1 - min(1, max(0, reward)) for reward in rewards[:3])

        rows = []
        for alpha in (0.0, 0.25, 0.5, 1.0, 2.0):
            reward_lists = [
                [self.parts(c, p)[0] for _, p in ranked]
                for c, ranked in self._candidates(alpha)
            ]
            regrets = (
                click_prob(sorted(r, reverse=True)) - click_prob(r)
                for r in reward_lists
            )
            rows.append(
                (
                    alpha,
                    len(reward_lists),
                    mean(map(click_prob, reward_lists)),
                    mean(regrets),
                )
            )
        return rows

    def rank_changes(self):
        rows = []
        for customer in self.users:
            entries = self.lists.get(customer)
            if moves := [
                (new, old) for new, _, _, old in self.moves(customer, entries)
            ]:
                shifts = [abs(new - old) for new, old in moves]
                inversions = sum(
                    above[1] > below[1] for above, below in combinations(moves, 2)
                )
                num_moved = sum(map(bool, shifts))
                rows.append((customer, len(moves), num_moved, mean(shifts), inversions))
        return rows

    def clicked_product_improvement(self):
        rows = []
        improvements = self._improvements(self.reranked(self.lists, self.users))
        for code, group in group_by_key(improvements, lambda pair: pair[0]).items():
            gains = np.array([gain for _, gain in group])
            num_improved = int((gains > 0).sum())
            num_worsened = int((gains < 0).sum())
            rows.append((code, len(gains), num_improved, num_worsened, gains.mean()))
        return rows

    def exposure_concentration(self):
        rows = []
        reranked = self.reranked(self.lists, self.lists)
        for label, rankings in ("stored", self.lists), ("reranked", reranked):
            counts = Counter(
                p for entries in rankings.values() for _, p in (entries or [])[:3]
            )
            exposures = [counts[code] for code in self.products]
            abs_diff_sum = sum(
                int(abs(np.array(exposures) - count).sum()) for count in exposures
            )
            gini = safe_divide(abs_diff_sum, 2 * len(exposures) * sum(exposures))
            rows.append((label, sum(exposures), sum(map(bool, exposures)), gini))
        return rows

    def model_drift(self):
        counts = Counter(obs.product for obs in self.looks())
        trained = self.learned(self.looks())
        rows = []
        for code in counts.keys() & self.products.keys():
            old = theta(self.models[code])
            new = theta(trained[code])
            rows.append(
                (code, counts[code], *map(np.linalg.norm, (old, new, new - old)))
            )
        return rows

    def online_prediction_error(self):
        def arrival_key(obs):
            return obs.event["received_ts"], obs.event["event_id"]

        rows = []
        for code, group in group_by_key(self.looks(), lambda obs: obs.product).items():
            if code not in self.models:
                continue
            models, errors = {code: self.models[code]}, []
            for _, batch in groupby(sorted(group, key=arrival_key), arrival_key):
                batch = list(batch)
                for obs in batch:
                    errors.append(
                        (obs.reward - self.parts(obs.customer, code, models)[0]) ** 2
                    )
                models = self.learned(batch, models)
            rows.append((code, len(group), mean(errors)))
        return rows

    def holdout_ranking_quality(self):
        train_events, test_events = self.split()
        models = self.learned(self.looks(events=train_events))
        rows = []
        for alpha in (0.0, 0.25, 1.0):
            rankings = self.reranked(self.lists, self.lists, models, alpha)
            rows.append(
                (
                    alpha,
                    mean(1 / pos for pos in self._click_places(rankings, test_events)),
                )
            )
        return rows

    def holdout_calibration(self):
        train_events, test_events = self.split()
        models = self.learned(self.looks(events=train_events))
        predictions = [
            (
                round(
                    min(1, max(0, self.parts(obs.customer, obs.product, models)[0])), 9
                ),
                obs.reward,
            )
            for obs in self.looks(events=test_events)
            if obs.product in models
        ]
        bins = group_by_key(predictions, lambda pair: min(9, math.floor(10 * pair[0])))
        return [
            (bin_id, len(group), *np.mean(group, axis=0))
            for bin_id, group in bins.items()
        ]

    def feature_ablation(self):
        train_set, test_set = (
            [obs for obs in self.looks(events=events) if obs.product in self.products]
            for events in self.split()
        )
        rows = []
        for name, dims in (
            ("customer", [0, 1, 2, 3]),
            ("product", [4, 5]),
            ("all", list(range(6))),
        ):
            models = dict.fromkeys(self.products, default_model(len(dims)))
            for obs in train_set:
                x, (a, b) = (
                    self.context(obs.customer, obs.product)[dims],
                    models[obs.product],
                )
                models[obs.product] = a + np.outer(x, x), b + obs.reward * x
            thetas = {code: theta(model) for code, model in models.items()}
            errors = (
                (
                    o.reward
                    - self.context(o.customer, o.product)[dims] @ thetas[o.product]
                )
                ** 2
                for o in test_set
            )
            rows.append((name, len(test_set), mean(errors)))
        return rows

    def validate_inputs(self):
        rows = []

        def record_issues(table, key, issues, count=1):
            rows.extend(
                (table, str(key), name, count)
                for name, found in issues.items()
                if found
            )

        def check_features(row, columns):
            values = [
                v for v in map(row.get, columns) if v is not None and not math.isnan(v)
            ]
            return {
                "feature_missing": len(values) < len(columns),
                "feature_range": any(not 0 <= value <= 1 for value in values),
            }

        for customer, row in self.customers.items():
            record_issues(
                "user_features", customer, check_features(row, CUSTOMER_COLUMNS)
            )
        for code, row in self.products.items():
            missing = row["a_i"] is None or row["b_i"] is None
            model_issues = {
                "model_missing": missing,
                "model_shape": not missing and not is_complete(row),
            }
            record_issues(
                "product_matrices",
                code,
                check_features(row, PRODUCT_COLUMNS) | model_issues,
            )
        for customer, entries in self.lists.items():
            entries = entries or []
            non_null = [product for _, product in entries if product is not None]
            issues = {
                "list_empty": not entries,
                "list_positions": [pos for pos, _ in entries]
                != list(range(1, len(entries) + 1)),
                "null_product": len(non_null) < len(entries),
                "repeated_product": len(set(non_null)) < len(non_null),
            }
            record_issues("user_product_rankings", customer, issues)
        for event_id, group in group_by_key(
            self.events, lambda event: event["event_id"]
        ).items():
            key_missing = not group[0]["user_id"] or not group[0]["item_id"]
            issues = {"key_missing": key_missing, "repeated_event": group[1:]}
            record_issues("add_to_cart_data", event_id, issues, len(group))
        return rows

    def model_health(self):
        rows = []
        for code, (a, b) in self.models.items():
            issues = {
                "incomplete": not is_complete(self.products[code]),
                "singular": not inverse_or_zeros(a).any(),
                "asymmetric": (a != a.T).any(),
                "indefinite": any(np.linalg.det(a[:n, :n]) <= 0 for n in range(1, 7)),
            }
            if issue := next((name for name, found in issues.items() if found), None):
                rows.append((code, issue, None, None))
            else:
                status = "untrained" if is_untrained((a, b)) else "ok"
                rows.append(
                    (code, status, np.linalg.det(a), inverse_or_zeros(a).trace())
                )
        return rows

    def missing_references(self):
        missing = Counter()
        for customer, _, product in self.entries():
            missing["product_without_model", product] += product not in self.products
            missing["customer_without_features", customer] += (
                customer not in self.customers
            )
        for event in self.events:
            missing["user_without_list", event["user_id"]] += (
                event["user_id"] not in self.lists
            )
        return [
            (issue, key, n)
            for (issue, key), n in missing.items()
            if n and key is not None
        ]

    def stream_cascade_rewards(self):
        return [
            (obs.event["event_id"], *obs[1:], *self.context(obs.customer, obs.product))
            for obs in self.looks()
        ]

    def stream_model_state(self):
        return flatten_models(self.learned(self.looks()))

    def stream_daily_rounds(self):
        return self.entries(self.learn_and_rerank(events for _, events in self.days()))

    def stream_live_reranking(self, hours=12):
        batches = group_by_key(
            self.events, lambda event: time_bucket(event["received_ts"], hours)
        )
        return self.entries(
            self.learn_and_rerank(batches[bucket] for bucket in sorted(batches))
        )

    def stream_learn_and_serve(self, hours=1):
        rows, observations = [], self.looks()
        by_bucket = group_by_key(
            self.requests, lambda request: time_bucket(request["request_ts"], hours)
        )
        for bucket, requests in by_bucket.items():
            models = self.learned(
                o
                for o in observations
                if time_bucket(o.event["received_ts"], hours) < bucket
            )
            for request in requests:
                ranked = self.ordered(
                    request["customer_id"], request["candidates"], models
                )
                slots = enumerate(ranked[: max(request["slot_count"] or 0, 0)], 1)
                rows += [
                    (request["request_id"], slot, p, score)
                    for slot, (score, p) in slots
                ]
        return rows

    def publish_named_tables(self):
        totals = {code: values for code, *values in self.round_resume()}
        rankings, _ = self._round()
        return [
            (*entry, *totals.get(entry[2], (None, None)))
            for entry in self.entries(rankings)
        ]

    def extend_lists_from_baskets(self):
        txns_by_product = {
            code: {line["transaction_id"] for line in lines}
            for code, lines in group_by_key(
                self.lines, lambda line: line["product_code"]
            ).items()
            if code is not None
        }
        rows = []
        for customer, entries in self.lists.items():
            listed = {product for _, product in entries or []}
            listed_txns = [
                txns_by_product[product] for product in listed & txns_by_product.keys()
            ]
            ranked = sorted(
                (
                    -max(
                        len(txns & other) / len(txns | other) for other in listed_txns
                    ),
                    code,
                )
                for code, txns in txns_by_product.items()
                if code not in listed and any(txns & other for other in listed_txns)
            )
            rows += [
                (customer, n, p, -neg_jaccard)
                for n, (neg_jaccard, p) in enumerate(ranked[:5], 1)
            ]
        return rows

    def impression_report(self):
        def group_key(request):
            surface = request["surface"]
            return request["request_ts"].date(), (
                "unknown" if surface is None else surface
            )

        rows = []
        for key, requests in group_by_key(self.requests, group_key).items():
            logged = [(r["candidates"] or [], r["clicked_item"]) for r in requests]
            impressions = sum(len(shown) - shown.count(None) for shown, _ in logged)
            filled = [(shown, item) for shown, item in logged if set(shown) - {None}]
            clicked = [(shown, item) for shown, item in filled if item is not None]
            positions = [
                shown.index(item) + 1 for shown, item in clicked if item in shown
            ]
            counts = (
                len(logged) - len(filled),
                len(filled) - len(clicked),
                len(positions),
            )
            metrics = safe_divide(100 * len(positions), impressions), mean(positions)
            rows.append(
                (
                    *key,
                    len(logged),
                    impressions,
                    *counts,
                    len(clicked) - len(positions),
                    *metrics,
                )
            )
        return rows

    def on_time_events(self):
        return [
            event
            for event in self.events
            if event["event_ts"]
            and abs(event["event_ts"] - event["received_ts"]) <= timedelta(hours=1)
        ]

    def stream_hourly_click_stats(self):
        rows = []
        hour_start = {"minute": 0, "second": 0, "microsecond": 0}
        by_hour = group_by_key(
            self.on_time_events(), lambda e: e["event_ts"].replace(**hour_start)
        )
        for hour, events in by_hour.items():
            observations = self.looks(events=events)
            clicks = filter_clicked(observations)
            metrics = safe_divide(100 * len(clicks), len(observations)), mean(
                obs.position for obs in clicks
            )
            rows.append((hour, len(events), len(clicks), len(observations), *metrics))
        return rows

    def stream_distinct_feedback(self):
        observations = self.looks(events=distinct(self.events, "event_id"))
        return [
            (
                code,
                len(group),
                sum(o.reward for o in group),
                max(o.event["received_ts"] for o in group),
            )
            for code, group in group_by_key(
                observations, lambda obs: obs.product
            ).items()
            if code is not None
        ]

    def stream_slot_decisions(self):
        decisions = {
            request["request_id"]: self._answer(request) for request in self.requests
        }
        return [
            (
                request_id,
                [product for _, product in ranked],
                ranked[0][0] if ranked else None,
            )
            for request_id, ranked in decisions.items()
        ]

    def stream_ranking_upserts(self):
        return [
            (customer, pos, product, update_id)
            for customer, (_, update_id, entries) in self._upserted().items()
            for pos, product in entries or []
        ]
