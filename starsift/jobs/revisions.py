"""Apply score updates, vote count updates and deletes to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.changes import find_invalid_changes, get_latest_changes
from starsift.operators.ranking import product_totals
from starsift.plans.scratch import materialize, materialize_with_size
from starsift.plans.skew import lookup_join
from starsift.schemas import PRODUCT_TOTALS_SCHEMA
from starsift.sources.versioned import VersionedTable, overwrite_table


def get_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of per-product totals used to compute Bayesian scores."""
    return VersionedTable(spark, path, PRODUCT_TOTALS_SCHEMA, ["product_id"])


def apply_changes(
    table: VersionedTable, latest_changes: DataFrame, version: int | None = None
) -> None:
    """Apply the upserts and deletes from ``changes.get_latest_changes``. Only changed reviews are written."""
    table.upsert(
        latest_changes.filter("NOT is_deleted"),
        cleared=latest_changes.filter("is_deleted"),
        version=version,
    )


def merge_changes(
    table: VersionedTable, changes: DataFrame, quarantine_path: str
) -> DataFrame:
    """Merge a change feed into ``table`` in a single commit and return the applied changes.

    Merging the same feed is idempotent. Successive feeds must arrive in order; for out-of-order
    changes, use ``streaming.ingest.ReviewUpsertJob``.
    """
    overwrite_table(find_invalid_changes(changes), quarantine_path)
    latest_changes = materialize(get_latest_changes(changes))
    apply_changes(table, latest_changes)
    return latest_changes


def refresh_totals(
    totals_table: VersionedTable, reviews: DataFrame, changes: DataFrame
) -> None:
    """Recompute the stored totals from ``reviews`` for the products in ``changes``.

    Only the affected products are recomputed. Unlike applying deltas, this is safe to retry
    after a failure and does not accumulate floating-point error.
    """
    affected_products = materialize_with_size(changes.select("product_id").distinct())
    affected_reviews_df = lookup_join(
        reviews.select("product_id", "score"), affected_products, "product_id", "semi"
    )
    totals_table.upsert(
        product_totals(affected_reviews_df), cleared=affected_products.rows
    )
