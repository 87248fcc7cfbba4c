"""Streaming jobs that score incoming ratings with models persisted before the stream starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastekin.functions.periods import utc_day
from tastekin.functions.ratings import absolute_error
from tastekin.operators.baseline import BaselineModel
from tastekin.operators.cleaning import filter_valid_ratings
from tastekin.operators.deviations import build_user_vectors
from tastekin.operators.events import counted_ratings
from tastekin.operators.neighbours import DEFAULT_K
from tastekin.operators.prediction import NeighbourModel
from tastekin.sources.batches import AppendTable, TotalsTable
from tastekin.stores.models import load_or_fit
from tastekin.streaming.job import StreamJob


class BaselineErrorMonitor(StreamJob):
    """Track the baseline model's MAE per UTC arrival day to detect model drift."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        self.model = load_or_fit(
            spark,
            BaselineModel,
            f"{path}/model",
            lambda: BaselineModel.fit(filter_valid_ratings(history)),
        )
        self.days = TotalsTable(
            spark,
            f"{path}/days",
            "received_day date, n_events bigint, n_cold bigint, error_sum double, mae double",
            ["received_day"],
            derived={"mae": "error_sum / n_events"},
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return counted_ratings(stream)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        deltas = self.model.predict(rows).select(
            utc_day("received_at").alias("received_day"),
            expr("1L AS n_events"),
            expr("bigint(user_count = 0 OR item_count = 0) AS n_cold"),
            absolute_error().alias("error_sum"),
        )
        self.days.add(batch_id, deltas)

    def result(self) -> DataFrame:
        return self.days.read().drop("error_sum")


class NeighbourScores(StreamJob):
    """Store each incoming rating with the prediction from the user's ``k`` nearest neighbours."""

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame, k: int = DEFAULT_K
    ):
        super().__init__(spark, path)

        def fit() -> NeighbourModel:
            return NeighbourModel.fit(
                build_user_vectors(filter_valid_ratings(history)), k
            )

        self.model = load_or_fit(spark, NeighbourModel, f"{path}/model", fit)
        self.scores = AppendTable(
            spark,
            f"{path}/scores",
            "event_id bigint, user_id bigint, item_id bigint, rating double, prediction double",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return counted_ratings(stream)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.scores.write(batch_id, self.model.predict(rows))

    def result(self) -> DataFrame:
        return self.scores.read()
