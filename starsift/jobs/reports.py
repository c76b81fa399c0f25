"""Generate CSV reports for the five standard analyses."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.errors import InvalidRequest
from starsift.functions.periods import MIN_YEAR, MAX_YEAR
from starsift.operators.helpfulness import select_top_users, user_helpfulness
from starsift.operators.ranking import rank_products
from starsift.operators.recommend.single import (
    top_predictions,
    predict_ratings,
    recommend_products,
    get_user_history,
)
from starsift.operators.sampling import pick_random_user
from starsift.operators.trends import (
    monthly_rating_trend,
    monthly_totals,
    observed_year_span,
    yearly_rating_trend,
)
from starsift.plans.ordering import ranking_order
from starsift.plans.scratch import materialize
from starsift.sources.reports import read_report, report_path, write_report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A saved report. ``resolved`` holds the effective values of arguments that can be inferred."""

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)
    resolved: dict[str, Any]

    def read(self) -> DataFrame:
        """Read the report using the internal column names rather than the CSV header."""
        return read_report(self.spark, self.path, self.schema)


class Reports:
    """Thread-safe writer that saves reports on ``reviews`` to ``output_dir``.

    Each report is a single CSV file and overwrites any previous report with the same arguments.
    """

    def __init__(self, reviews: DataFrame, output_dir: str) -> None:
        self.reviews = reviews
        self.folder = output_dir
        self._writing: dict[str, Lock] = defaultdict(Lock)

    def rank(self) -> Report:
        """Report the top 20 products by Bayesian mean."""
        sort_cols = ranking_order("score", "product_id")
        return self._save(self._ranking(), ["rank"], ["productId", "score"], sort_cols)

    def recommend(self, user_id: str | None = None, seed: int = 0) -> Report:
        """Report the top 20 unseen products for ``user_id``, which defaults to the author of a random review."""
        if user_id is None:
            sampled_row = pick_random_user(self.reviews, seed).first()
            if sampled_row is None:
                raise InvalidRequest("there is no review to draw a user from")
            user_id = sampled_row.user_id
            log.info("Recommending for the randomly drawn user %r", user_id)
        df = self._recommendations(user_id)
        header = ["productId", "productPrediction"]
        sort_cols = ranking_order("prediction", "product_id")
        return self._save(df, ["recommend", user_id], header, sort_cols, user=user_id)

    def yearly_trend(
        self,
        product_ids: Sequence[str],
        year_from: int | None = None,
        year_to: int | None = None,
    ) -> Report:
        """Report the mean score per product and year. Omitted bounds default to the first or last observed year."""
        df = self._yearly_means(product_ids, year_from, year_to)
        if year_from is None or year_to is None:
            year_range = observed_year_span(df.coalesce(1)).first()
            year_from = year_range.first_year if year_from is None else year_from
            year_to = year_range.last_year if year_to is None else year_to
            log.info("The yearly trend runs from %s to %s", year_from, year_to)
        name_parts = ["yearly", year_from, year_to, *sorted(set(product_ids))]
        header = ["productId", "year", "avgScore"]
        sort_cols = ["review_year", "product_id"]
        return self._save(
            df, name_parts, header, sort_cols, year_from=year_from, year_to=year_to
        )

    def monthly_trend(self, product_ids: Sequence[str], year: int) -> Report:
        """Report the mean score per product and month of ``year``."""
        df = self._monthly_means(product_ids, year)
        name_parts = ["monthly", year, *sorted(set(product_ids))]
        return self._save(
            df,
            name_parts,
            ["productId", "month", "avgScore"],
            ["review_month", "product_id"],
        )

    def helpful_users(self, threshold: int = 0, limit: int = 20) -> Report:
        """Report the top ``limit`` users with helpfulness above ``threshold``."""
        df = select_top_users(self._user_helpfulness(), threshold, limit)
        header = ["userId", "userHelpfulness"]
        sort_cols = ranking_order("user_helpfulness", "user_id")
        return self._save(df, ["helpfulness", threshold, limit], header, sort_cols)

    def _ranking(self) -> DataFrame:
        return rank_products(self.reviews)

    def _recommendations(self, user_id: str) -> DataFrame:
        return recommend_products(self.reviews, user_id)

    def _yearly_means(
        self, product_ids: Sequence[str], year_from: int | None, year_to: int | None
    ) -> DataFrame:
        df = yearly_rating_trend(self.reviews, product_ids, year_from, year_to)
        return materialize(df) if None in (year_from, year_to) else df

    def _monthly_means(self, product_ids: Sequence[str], year: int) -> DataFrame:
        return monthly_rating_trend(self.reviews, product_ids, year)

    def _user_helpfulness(self) -> DataFrame:
        return user_helpfulness(self.reviews)

    def _save(
        self,
        df: DataFrame,
        name_parts: Sequence[Any],
        header: Sequence[str],
        sort_cols: Sequence[Column | str],
        **resolved_args: Any,
    ) -> Report:
        path = report_path(self.folder, *name_parts)
        with self._writing[path]:
            write_report(
                df.coalesce(1), path, files=None, order=sort_cols, header=header
            )
        log.info("Saved %s", path)
        return Report(df.sparkSession, path, df.schema, resolved_args)


class BatchReports(Reports):
    """Report writer that shares computation across a predeclared set of known ``users`` and ``product_ids``.

    Each report type scans the reviews once, on first use, and materializes the result. Individual
    reports then filter that result.
    """

    def __init__(
        self,
        reviews: DataFrame,
        output_dir: str,
        users: Collection[str],
        product_ids: Collection[str],
    ) -> None:
        super().__init__(reviews, output_dir)
        self._users = sorted(users)
        self._products = sorted(product_ids)
        self._results: dict[str, DataFrame] = {}
        self._computing: dict[str, Lock] = defaultdict(Lock)

    def _once(self, cache_key: str, compute: Callable[[], DataFrame]) -> DataFrame:
        with self._computing[cache_key]:
            if cache_key not in self._results:
                self._results[cache_key] = materialize(compute())
        return self._results[cache_key]

    def _ranking(self) -> DataFrame:
        return self._once("ranking", super()._ranking)

    def _recommendations(self, user_id: str) -> DataFrame:
        def compute_predictions() -> DataFrame:
            return predict_ratings(
                self.reviews, get_user_history(self.reviews, *self._users)
            )

        return top_predictions(self._once("predictions", compute_predictions), user_id)

    def _yearly_means(
        self, product_ids: Sequence[str], year_from: int | None, year_to: int | None
    ) -> DataFrame:
        first_year = MIN_YEAR if year_from is None else year_from
        last_year = MAX_YEAR if year_to is None else year_to
        return self._period_means(product_ids, first_year, last_year, "review_year")

    def _monthly_means(self, product_ids: Sequence[str], year: int) -> DataFrame:
        return self._period_means(product_ids, year, year, "review_month")

    def _period_means(
        self,
        product_ids: Sequence[str],
        first_year: int,
        last_year: int,
        period_col: str,
    ) -> DataFrame:
        product_reviews_df = self.reviews.filter(
            F.col("product_id").isin(self._products)
        )
        monthly_totals_df = self._once(
            "months", lambda: monthly_totals(product_reviews_df)
        )
        predicate = F.col("product_id").isin(list(product_ids)) & F.col(
            "review_year"
        ).between(first_year, last_year)
        by_period = (
            monthly_totals_df.filter(predicate)
            .coalesce(1)
            .groupBy("product_id", period_col)
        )
        return by_period.agg(F.expr("sum(score_sum) / sum(review_count) AS avg_score"))

    def _user_helpfulness(self) -> DataFrame:
        return self._once("helpfulness", super()._user_helpfulness)
