"""Data quality metrics for raw dumps and review tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import to_local_date, is_in_date_range
from starsift.operators.cleaning import usable_reviews
from starsift.operators.parsing import REASONS, validate_records, split_blocks
from starsift.schemas import REVIEW_FIELDS


def dump_quality(blocks: DataFrame) -> DataFrame:
    """Count accepted, rejected, duplicate and out-of-range (score outside 1-5) records per ``dump_name``."""
    validated = validate_records(split_blocks(blocks.select("dump_name", "block_text")))
    record_counts = validated.groupBy("dump_name", "reason", *REVIEW_FIELDS).agg(
        F.count("*").alias("copies")
    )
    # Add a placeholder row per dump so that dumps without records still appear in the report.
    placeholders = blocks.selectExpr("dump_name", "0L AS copies").distinct()

    def count_if_expr(condition: str) -> str:
        return f"sum(if({condition}, copies, 0))"

    metrics = {
        "record_count": "sum(copies)",
        "accepted": count_if_expr("reason IS NULL"),
        **{reason: count_if_expr(f"reason = '{reason}'") for reason in REASONS},
        "repeated": "sum(if(reason IS NULL AND copies > 1, copies - 1, 0))",
        "off_scale": count_if_expr("reason IS NULL AND score NOT BETWEEN 1 AND 5"),
    }
    return (
        record_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("dump_name")
        .agg(
            *[
                F.expr(f"{metric_expr} AS {name}")
                for name, metric_expr in metrics.items()
            ]
        )
    )


def table_summary(raw_reviews: DataFrame) -> DataFrame:
    """Return one row with the size, sparsity, mean score and year range of an uncleaned review table.

    Only ``row_count`` includes invalid rows.
    """
    distinct_reviews = (
        usable_reviews(raw_reviews)
        .groupBy(*REVIEW_FIELDS)
        .agg(F.count("*").alias("copies"))
    )
    year = F.when(is_in_date_range("review_time"), F.year(to_local_date("review_time")))
    user_product_stats = distinct_reviews.groupBy("user_id", "product_id").agg(
        F.expr("sum(copies) AS reviews"),
        F.expr("sum(copies - 1) AS repeats"),
        F.expr("sum(score * copies) AS score_sum"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )
    totals = user_product_stats.selectExpr(
        "coalesce(sum(reviews), 0) AS review_count",
        "count(DISTINCT user_id) AS user_count",
        "count(DISTINCT product_id) AS product_count",
        "count(*) AS pair_count",
        "coalesce(sum(repeats), 0) AS repeated",
        "sum(score_sum) / sum(reviews) AS global_mean",
        "min(first_year) AS first_year",
        "max(last_year) AS last_year",
    )
    return totals.select(
        raw_reviews.selectExpr("count(*)").scalar().alias("row_count"), "*"
    )
