"""Serve recommendations for a stream of requests."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.recommend.lists import (
    recommend_for_users,
    unanswerable_requests,
)
from starsift.operators.recommend.matrix import RatingMatrix
from starsift.plans.skew import skew_join
from starsift.schemas import INPUT_TABLE_SCHEMAS
from starsift.streaming.base import StreamJob


class RecommendationJob(StreamJob):
    """Appends recommendations to ``answers``, and requests that cannot be served to ``unanswerable``.

    The rating matrix is built once from the static ``reviews`` and reused across micro-batches.
    """

    def __init__(self, spark: SparkSession, folder: str, reviews: DataFrame) -> None:
        super().__init__(spark, folder)
        self.matrix = RatingMatrix(reviews)
        self.answers = self._sink(
            "answers",
            "request_id BIGINT, requester_id STRING, product_id STRING, prediction DOUBLE, place INT",
        )
        self.unanswerable = self._sink(
            "unanswerable",
            f"{INPUT_TABLE_SCHEMAS['recommend_requests']}, reason STRING",
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, version: int) -> None:
        self.unanswerable.append(unanswerable_requests(self.matrix, batch), version)
        requests = batch.withColumnRenamed("user_id", "requester_id")
        recommendations = recommend_for_users(self.matrix, batch)
        self.answers.append(
            skew_join(requests, recommendations, "requester_id"), version
        )
