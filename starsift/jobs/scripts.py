"""Run scripts of analysis commands against a dump. See ``operators.commands`` for the supported commands."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InvalidRequest
from starsift.jobs.ingest import load_dump, read_dump
from starsift.jobs.reports import Report, Reports, BatchReports
from starsift.operators.commands import validate_commands
from starsift.operators.sampling import pick_random_user, resize_reviews
from starsift.plans.scratch import materialize_with_metrics
from starsift.sources.dumps import DumpFormat
from starsift.sources.scripts import read_scripts
from starsift.sources.tables import empty_table

log = logging.getLogger(__name__)

MAX_CONCURRENT_COMMANDS = 8

_SIZE_MESSAGE = "The table now has %d reviews"
_RESULTS_SCHEMA = "script_path STRING, line_no INT, subject_id STRING, period_no INT, result_value DOUBLE"


class CommandResult(NamedTuple):
    """Result of one script line: a ``report`` on success, or an error message in ``refusal``."""

    script_path: str
    line_no: int
    report: Report | None
    refusal: str | None


def log_review_count(reviews: DataFrame) -> DataFrame:
    """Log the review count, for example after resizing, and return ``reviews`` unchanged."""
    log.info(_SIZE_MESSAGE, reviews.count())
    return reviews


def run_scripts(
    spark: SparkSession,
    dump_path: str,
    script_path: str,
    report_dir: str,
    size_factor: float = 1.0,
    seed: int = 0,
    table_path: str | None = None,
    dump_format: DumpFormat = DumpFormat(),
) -> list[CommandResult]:
    """Read the dump once and write a report for each command in the scripts at ``script_path``.

    If ``table_path`` is set, the reviews are persisted there and the dump is skipped once that table exists.
    Invalid commands are logged and do not stop the others. Commands of the same type share one scan of the
    reviews. Commands run concurrently because a single command leaves the cluster idle between its stages.
    """
    if table_path:
        reviews = load_dump(
            spark, dump_path, table_path, dump_format=dump_format, once=True
        )
    else:
        reviews = read_dump(spark, dump_path, dump_format=dump_format)
    if size_factor != 1 or not table_path:
        reviews, metrics = materialize_with_metrics(
            resize_reviews(reviews, size_factor, seed), size=F.count("*")
        )
        log.info(_SIZE_MESSAGE, metrics["size"])

    commands_df = validate_commands(reviews, read_scripts(spark, script_path)).filter(
        "status != 'blank'"
    )
    lines = sorted(commands_df.collect(), key=lambda line: line.line_id)
    valid_lines = [line for line in lines if line.status == "ok"]
    user_ids = {line.user_id for line in valid_lines if line.command == "recommend"}
    sampled_row = pick_random_user(reviews, seed).first() if None in user_ids else None
    random_user_id = sampled_row.user_id if sampled_row else None
    if sampled_row:
        log.info("Recommending for the randomly drawn user %r", random_user_id)
    product_ids = {
        product_id for line in valid_lines for product_id in line.product_ids or ()
    }
    reports = BatchReports(
        reviews, report_dir, (user_ids | {random_user_id}) - {None}, product_ids
    )

    def run_line(line: Row) -> CommandResult:
        try:
            return CommandResult(
                *line.line_id, _run_command(reports, line, random_user_id), None
            )
        except InvalidRequest as error:
            log.warning("%s:%d: refused %r: %s", *line.line_id, line.line_text, error)
            return CommandResult(*line.line_id, None, str(error))

    with ThreadPoolExecutor(MAX_CONCURRENT_COMMANDS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_line), line)
            for line in lines
        ]
    return [future.result() for future in futures]


def _run_command(reports: Reports, line: Row, random_user_id: str | None) -> Report:
    match line.status, line.command:
        case "ok", "rank":
            return reports.rank()
        case "ok", "recommend":
            return reports.recommend(line.user_id or random_user_id)
        case "ok", "evolutionY":
            return reports.yearly_trend(line.product_ids, line.year_from, line.year_to)
        case "ok", "evolutionM":
            return reports.monthly_trend(line.product_ids, line.year_from)
        case "ok", "helpfulness":
            return reports.helpful_users(line.threshold, line.row_limit)
        case "unknown_id", _:
            raise InvalidRequest(f"unknown_id {line.unknown_id}")
        case status, _:
            raise InvalidRequest(status)


def read_script_results(
    spark: SparkSession, results: Sequence[CommandResult]
) -> DataFrame:
    """Union all saved reports into a common schema. ``period_no`` is the year or month, or 0 if not applicable."""

    def read_normalized_report(result: CommandResult) -> DataFrame:
        df = result.report.read()
        subject_col, *period_cols, value_col = df.columns
        line_id_cols = F.lit(result.script_path), F.lit(result.line_no)
        return df.select(
            *line_id_cols,
            subject_col,
            period_cols[0] if period_cols else F.lit(0),
            value_col,
        )

    report_dfs = (read_normalized_report(result) for result in results if result.report)
    return reduce(DataFrame.union, report_dfs, empty_table(spark, _RESULTS_SCHEMA))
