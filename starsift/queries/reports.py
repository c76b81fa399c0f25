"""End-to-end jobs from raw text dumps to CSV reports. Each job reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.reports import Reports
from starsift.jobs.scripts import run_scripts, read_script_results
from starsift.operators.commands import validate_commands, parse_commands
from starsift.operators.lookup import get_most_reviewed_ids
from starsift.operators.parsing import parse_reviews, split_blocks
from starsift.plans.ordering import top_n_with_rank
from starsift.plans.scratch import materialize, create_scratch_dir
from starsift.queries.inputs import load_dump_reviews, get_output_dir, stage_text_dumps
from starsift.sources.staging import STAGED_DUMP_FORMAT, write_scripts
from starsift.sources.tables import empty_table, read_table


def _build_reports(spark: SparkSession, data_dir: str) -> Reports:
    return Reports(
        materialize(load_dump_reviews(spark, data_dir)),
        get_output_dir(spark, "reports"),
    )


def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by Bayesian mean rating, using a single pass over the dumps."""
    return (
        Reports(load_dump_reviews(spark, data_dir), get_output_dir(spark, "reports"))
        .rank()
        .read()
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 unseen products with the highest predicted rating for the most active user."""
    reports = _build_reports(spark, data_dir)
    if top_user_ids := get_most_reviewed_ids(reports.reviews, "user_id", 1):
        return reports.recommend(top_user_ids[0]).read()
    return empty_table(spark, "product_id STRING, prediction DOUBLE")


def recommend_for_random_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products for the author of a randomly selected review."""
    reports = _build_reports(spark, data_dir)
    if reports.reviews.isEmpty():
        return empty_table(
            spark,
            "requester_id STRING, place INT, product_id STRING, prediction DOUBLE",
        )
    report = reports.recommend(seed=0)
    return top_n_with_rank(report.read(), "prediction", "product_id", 20).select(
        F.lit(report.resolved["user"]).alias("requester_id"),
        "place",
        "product_id",
        "prediction",
    )


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean ratings from 2009 to 2012 for the 20 most reviewed products."""
    reports = _build_reports(spark, data_dir)
    if product_ids := get_most_reviewed_ids(reports.reviews, "product_id", 20):
        return reports.yearly_trend(product_ids, 2009, 2012).read()
    return empty_table(spark, "product_id STRING, review_year INT, avg_score DOUBLE")


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean ratings in 2009 for the 20 most reviewed products."""
    reports = _build_reports(spark, data_dir)
    if product_ids := get_most_reviewed_ids(reports.reviews, "product_id", 20):
        return reports.monthly_trend(product_ids, 2009).read()
    return empty_table(spark, "product_id STRING, review_month INT, avg_score DOUBLE")


def top_helpful_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by helpfulness among those above 65 percent."""
    return _build_reports(spark, data_dir).helpful_users(threshold=65, limit=100).read()


def validate_command_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each script line without running any analysis."""
    reviews = parse_reviews(split_blocks(read_table(spark, data_dir, "review_blocks")))
    validated = validate_commands(reviews, read_table(spark, data_dir, "script_lines"))
    return validated.select("line_id", "script_name", "status", "unknown_id")


def run_command_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all scripts and return each line's report. Random-user reports are written but not returned."""
    scratch_dir = create_scratch_dir(spark, "scripts")
    lines = read_table(spark, data_dir, "script_lines")
    line_positions = write_scripts(lines, f"{scratch_dir}/scripts")
    paths = (
        stage_text_dumps(spark, data_dir),
        f"{scratch_dir}/scripts",
        get_output_dir(spark, "reports"),
    )
    outcomes = run_scripts(spark, *paths, dump_format=STAGED_DUMP_FORMAT)

    script_id_expr = (
        "bigint(regexp_extract(script_path, 'script=(-?[0-9]+)/[^/]+$')) AS script"
    )
    random_user_commands = parse_commands(lines).filter(
        "command = 'recommend' AND user_id IS NULL"
    )
    return (
        read_script_results(spark, outcomes)
        .selectExpr("*", script_id_expr)
        .join(line_positions, ["script", "line_no"])
        .join(random_user_commands, "line_id", "anti")
        .select("line_id", "subject_id", "period_no", "result_value")
    )
