"""Naive reference implementations of the analyses that cannot be expressed in SQL."""

import gzip
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from statistics import fmean

import numpy as np

from tests.samples import Review

_TRIM_CHARS = "".join(map(chr, range(33)))


def _parse_int(text: str, bits: int) -> int:
    if not re.fullmatch("[+-]?[0-9]+", text) or not -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        raise ValueError(text)
    return int(text)


def _parse_helpfulness_percent(votes: str) -> int:
    helpful, total = votes.split("/")[:2]
    if _parse_int(total, 32) == 0:
        return 0
    return _parse_int(
        str(min(math.trunc(_parse_int(helpful, 32) * 100 / int(total)), 100)), 32
    )


def parse_dump(text: str) -> list[Review]:
    reviews = []
    for record in text.split("\n\n"):
        fields = {}
        for line in record.split("\n"):
            label, *parts = line.split(":")
            key = [*label.split("/"), None][1]
            value = "".join(part.strip(_TRIM_CHARS) for part in parts)
            try:
                fields[key] = (
                    _parse_helpfulness_percent(value) if key == "helpfulness" else value
                )
            except ValueError:
                continue
        try:
            score, time = float(fields["score"]), _parse_int(fields["time"], 64)
            review = Review(
                fields["userId"],
                fields["productId"],
                score,
                time,
                fields["helpfulness"],
            )
        except (KeyError, ValueError):
            continue
        if math.isfinite(score) and set(fields["score"]) <= set("0123456789+-.eE"):
            reviews.append(review)
    return reviews


def parse_compressed_dump(file_bytes: bytes) -> list[Review]:
    return parse_dump(
        re.sub("\r\n?", "\n", gzip.decompress(file_bytes).decode("latin-1"))
    )


def group_reviews_by_user(reviews: Iterable[Review]) -> dict[str, list[Review]]:
    by_user = defaultdict(list)
    for review in reviews:
        by_user[review.user].append(review)
    return by_user


def neighbors(reviews: Sequence[Review], k: int, min_common: int = 1) -> list[tuple]:
    """Return each user's top ``k`` neighbors as ``(requester, user, common review count, similarity, rank)``."""
    by_user, rows = group_reviews_by_user(reviews), []
    for requester, requester_reviews in by_user.items():
        products, candidates = {review.product for review in requester_reviews}, []
        for user, user_reviews in by_user.items():
            common = [review for review in user_reviews if review.product in products]
            pairs = [
                (a.score, b.score)
                for b in common
                for a in requester_reviews
                if a.product == b.product
            ]
            squared_norm_product = sum(a * a for a, _ in pairs) * sum(
                b * b for _, b in pairs
            )
            if user != requester and squared_norm_product and len(common) >= min_common:
                cosine = sum(a * b for a, b in pairs) / math.sqrt(squared_norm_product)
                is_collinear = len(pairs) == 1 or abs(cosine) > 1
                candidates.append(
                    (
                        math.copysign(1, cosine) if is_collinear else cosine,
                        user,
                        len(common),
                    )
                )
        for rank, (similarity, user, common) in enumerate(
            sorted(candidates, reverse=True)[:k], 1
        ):
            rows.append((requester, user, common, similarity, rank))
    return rows


def recommendations(
    reviews: Sequence[Review], k: int, min_common: int = 1, limit: int = 20
) -> list[tuple]:
    """Return each user's recommendations as ``(requester, product, prediction, rank)``."""
    by_user = group_reviews_by_user(reviews)
    means = {
        user: fmean(review.score for review in user_reviews)
        for user, user_reviews in by_user.items()
    }
    similarities = defaultdict(list)
    weighted_deviations = defaultdict(Counter)
    rows = []
    for requester, user, _, similarity, _ in neighbors(reviews, k, min_common):
        similarities[requester].append(similarity)
        for review in by_user[user]:
            weighted_deviations[requester][review.product] += similarity * (
                review.score - means[user]
            )
    for requester, deviations in weighted_deviations.items():
        if total_weight := math.fsum(similarities[requester]):
            unseen = deviations.keys() - {
                review.product for review in by_user[requester]
            }
            predictions = [
                (product, means[requester] + deviations[product] / total_weight)
                for product in unseen
            ]
            predictions.sort(key=lambda entry: (-round(entry[1], 9), entry[0]))
            rows += [
                (requester, *entry, rank)
                for rank, entry in enumerate(predictions[:limit], 1)
            ]
    return rows


def k_core(reviews: Sequence[Review], k: int) -> set[tuple[str, str]]:
    edges = {review[:2] for review in reviews}
    while True:
        user_degrees, product_degrees = Counter(user for user, _ in edges), Counter(
            product for _, product in edges
        )
        remaining = {
            (user, product)
            for user, product in edges
            if min(user_degrees[user], product_degrees[product]) >= k
        }
        if remaining == edges:
            return edges
        edges = remaining


class DenseGraph:
    """The review graph as dense matrices over ``nodes``, which are ``(kind, id)`` pairs."""

    def __init__(self, reviews: Sequence[Review]) -> None:
        edges = [
            (("user", review.user), ("product", review.product)) for review in reviews
        ]
        self.nodes = sorted({node for edge in edges for node in edge})
        self.index = {node: i for i, node in enumerate(self.nodes)}
        self.users, self.products = np.array(
            [[self.index[node] for node in edge] for edge in edges]
        ).T
        self.scores = np.array([review.score for review in reviews])
        self.is_product = np.array([kind == "product" for kind, _ in self.nodes])
        self.links = np.zeros((len(self.nodes),) * 2)
        self.links[self.users, self.products] = self.links[
            self.products, self.users
        ] = 1
        self.moves = self.links / self.links.sum(axis=1, keepdims=True)

    def adjusted_means(self, user_penalty: float, product_penalty: float) -> np.ndarray:
        design = (
            np.eye(len(self.nodes))[self.users] + np.eye(len(self.nodes))[self.products]
        )
        penalties = np.diag(np.where(self.is_product, product_penalty, user_penalty))
        mean = self.scores.mean()
        return mean + np.linalg.solve(
            design.T @ design + penalties, design.T @ (self.scores - mean)
        )

    def reputations(self, iterations: int) -> np.ndarray:
        values = np.ones(len(self.nodes))
        for _ in range(iterations):
            for product in set(self.products):
                mask = self.products == product
                values[product] = np.average(
                    self.scores[mask], weights=values[self.users[mask]]
                )
            for user in set(self.users):
                mask = self.users == user
                values[user] = 1 / (
                    1 + np.mean((self.scores[mask] - values[self.products[mask]]) ** 2)
                )
        return values

    def walk_shares(self, teleport_prob: float) -> np.ndarray:
        transition = (1 - teleport_prob) * self.moves @ self.moves
        return np.linalg.solve(
            np.eye(len(self.nodes)) - transition.T,
            teleport_prob * self.is_product / self.is_product.sum(),
        )

    def proximities(self, stop_prob: float) -> np.ndarray:
        """Return the personalized PageRank matrix: row ``i`` is the end-node distribution of walks from ``i``."""
        return stop_prob * np.linalg.inv(
            np.eye(len(self.nodes)) - (1 - stop_prob) * self.moves
        )
