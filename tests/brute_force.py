"""Brute-force reference implementations using dense NumPy arrays, for small test datasets."""

import numpy as np

from tastekin.plans.shared_sql import TRAIN, latest_ratings_sql
from tests.compare import run_sql


class DenseRatings:
    """Dense user-item matrices with one rating per pair, with rows and columns sorted by ID."""

    def __init__(self, triples):
        self.users = sorted({user for user, _, _ in triples})
        self.items = sorted({item for _, item, _ in triples})
        self.row = {user: row for row, user in enumerate(self.users)}
        self.column = {item: column for column, item in enumerate(self.items)}
        ratings = np.full((len(self.users), len(self.items)), np.nan)
        for user, item, rating in triples:
            ratings[self.row[user], self.column[item]] = rating
        self.rated = ~np.isnan(ratings)
        self.means = np.nanmean(ratings, axis=1, keepdims=True)
        offsets = np.nan_to_num(ratings - self.means)
        scale = np.where(
            offsets > 0, 5 - self.means, np.where(offsets < 0, self.means - 1, 1)
        )
        self.deviations = offsets / scale
        norms = np.linalg.norm(self.deviations, axis=1, keepdims=True)
        self.units = self.deviations / np.where(norms > 0, norms, 1)
        self.cosines = np.round(self.units @ self.units.T, 9)

    @classmethod
    def read(cls, data_dir: str, source_sql: str = TRAIN) -> "DenseRatings":
        table = run_sql(
            data_dir,
            f"SELECT user_id, item_id, rating FROM {latest_ratings_sql(source_sql)}",
        )
        return cls(list(zip(*table.to_pydict().values())))

    def common_items(self) -> np.ndarray:
        indicators = self.rated.astype(float)
        return (indicators @ indicators.T).astype(int)

    def neighbours(self, user: int, k: int) -> list[tuple[int, float]]:
        """Return the ``k`` nearest neighbours as ``(user, similarity)``, including zero similarities."""
        cosines = self.cosines[self.row[user]]
        ranked_rows = [
            row for row in np.argsort(-cosines, kind="stable") if row != self.row[user]
        ]
        return [(self.users[row], cosines[row]) for row in ranked_rows[:k]]

    def predict(self, user: int, item: int, k: int) -> tuple[float, int]:
        """Return the k-NN prediction and the number of contributing neighbours."""
        votes = [
            (similarity, self.deviations[self.row[neighbour], self.column[item]])
            for neighbour, similarity in self.neighbours(user, k)
            if similarity
            and item in self.column
            and self.rated[self.row[neighbour], self.column[item]]
        ]
        deviation = (
            sum(s * d for s, d in votes) / sum(abs(s) for s, _ in votes) if votes else 0
        )
        mean = self.means[self.row[user], 0]
        return round(
            mean + deviation * (5 - mean if deviation > 0 else mean - 1), 9
        ), len(votes)
