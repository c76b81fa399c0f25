"""Connected components of owners with overlapping item sets, without enumerating all pairs in a component."""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph.components import connected_components
from starsift.plans.overlaps import mark_crowded_items, measure_pairs, search_pairs
from starsift.plans.scratch import SizedTable, materialize, materialize_with_size
from starsift.plans.skew import lookup_join, skew_join

# Up to this many owners per item, generating all pairs is cheaper than a pivot pass.
LARGE_POSTING_LIST_SIZE = 128

# Stop pivoting once this many attempts have each left more than STALL_RATIO of the unresolved pairs.
MAX_STALLED_ATTEMPTS = 3
STALL_RATIO = 0.9


def find_overlap_groups(
    memberships: DataFrame,
    min_shared: int | str,
    set_aside: int | str,
    match_on: Sequence[str] = (),
) -> DataFrame:
    """Return ``owner, group`` for owners in :func:`plans.overlaps.overlapping_pairs`, labelled by minimum owner.

    Owners in a large posting list are first compared with a single pivot from that list, which connects
    a clique with a linear number of edges. The pair search then skips all pairs within the largest
    known group on each item, and finds the remaining edges as usual.
    """
    join_keys = ["item", *match_on]
    marked = mark_crowded_items(memberships, set_aside, match_on)
    postings = marked.rows.filter("NOT is_aside").selectExpr(
        "owner", "size", *join_keys, "owner AS label"
    )
    hot_items = materialize_with_size(
        postings.groupBy(*join_keys)
        .count()
        .filter(f"count > {LARGE_POSTING_LIST_SIZE}")
    )
    edges = postings.select("owner", "label").limit(0)
    if hot_items.size:
        groups, largest_groups = _link_to_pivots(
            materialize(lookup_join(postings, hot_items, join_keys)),
            marked,
            min_shared,
            match_on,
        )
        labelled = lookup_join(
            lookup_join(marked.rows, groups, "owner", "left"),
            largest_groups,
            join_keys,
            "left",
        )
        label_exprs = (
            "coalesce(group, owner) AS label",
            "coalesce(group, owner) <=> home AS is_home",
        )
        edges = groups.rows
        marked = materialize_with_size(
            labelled.selectExpr(*marked.rows.columns, *label_exprs)
        )
    pairs = search_pairs(marked, min_shared, match_on).select("owner_a", "owner_b")
    return connected_components(pairs.union(edges)).toDF("owner", "group")


def _link_to_pivots(
    postings: DataFrame,
    marked: SizedTable,
    min_shared: int | str,
    match_on: Sequence[str],
) -> tuple[SizedTable, SizedTable]:
    """Return the ``owner, group`` assignments found through pivots, and each item's largest group as ``home``."""
    join_keys = ["item", *match_on]
    edges = postings.select("owner", "label").limit(0)
    stalled_attempts = 0
    unresolved_pairs = math.inf
    labelled = postings
    for attempt in count():
        pivot = F.expr(
            f"min(struct(-count, xxhash64({attempt}, owner), owner, size, label)) AS pivot"
        )
        pairs = (
            skew_join(labelled, labelled.groupBy(*join_keys).agg(pivot), join_keys)
            .filter("label != pivot.label")
            .groupBy("owner", "size")
            .agg(F.min("pivot").alias("pivot"))
            .selectExpr(
                "sort_array(array(struct(size, owner), struct(pivot.size, pivot.owner))) AS ends"
            )
            .selectExpr(
                "ends[0].owner", "ends[0].size", "ends[1].owner", "ends[1].size"
            )
            .toDF("owner_a", "size_a", "owner_b", "size_b")
        )
        matched_pairs = measure_pairs(materialize(pairs), marked, match_on).filter(
            f"shared >= {min_shared}"
        )
        components = connected_components(
            matched_pairs.select("owner_a", "owner_b").union(edges)
        )
        groups = materialize_with_size(components.toDF("owner", "group"))
        labelled = lookup_join(postings, groups, "owner", "left").withColumn(
            "label", F.coalesce("group", "owner")
        )
        largest_groups = materialize_with_size(
            labelled.groupBy(*join_keys, "label")
            .agg(F.expr("double(count(*)) AS n"))
            .groupBy(*join_keys)
            .agg(
                F.expr("max(struct(n, label)).label AS home"),
                F.expr("sum(n) AS n"),
                F.expr("max(n) AS at_home"),
            )
        )
        edges = groups.rows
        prev_unresolved_pairs = unresolved_pairs
        num_postings, unresolved_pairs = largest_groups.rows.selectExpr(
            "sum(n)", "sum(n * (n - at_home))"
        ).first()
        stalled_attempts += unresolved_pairs > STALL_RATIO * prev_unresolved_pairs
        if (
            unresolved_pairs <= LARGE_POSTING_LIST_SIZE * num_postings
            or stalled_attempts == MAX_STALLED_ATTEMPTS
        ):
            return groups, largest_groups
