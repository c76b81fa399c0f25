"""Community detection by greedy optimization of the review graph's bipartite modularity.

Modularity (Barber, 2007) is the fraction of edges within communities minus the fraction expected
at random. Subtracting the expected fraction stops a very popular product from pulling every user
into one community. A community's volume is the sum of its members' degrees.
"""

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph.links import (
    LinkLayout,
    as_nodes,
    distinct_links,
    laid_out,
)
from starsift.plans.ordering import top_k_per_group
from starsift.plans.scratch import (
    SizedTable,
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    release_materialized,
)
from starsift.plans.skew import HotKeys, skew_join

log = logging.getLogger(__name__)


def detect_communities(reviews: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign every user and product to a community. The number of communities is inferred from the data.

    Each product starts in its own community. Each sweep moves users to the community with the highest
    modularity gain, merges small communities into larger ones where the gain is positive, then moves
    products in the same way as users (based on Liu and Murata, 2010). Iteration stops when a sweep
    improves modularity by less than ``min_gain``, which is guaranteed because modularity cannot exceed 1.

    Returns:
        ``node_kind, node_id``; the ``community_id``, which is the community's most reviewed product;
        ``loyalty``, the fraction of the node's edges within its community; and the community's
        ``user_count, product_count``.
    """
    if not min_gain > 0:
        raise ValueError("min_gain must be positive")
    edges = _build_edges_with_degrees(reviews)
    singletons = edges.rows.selectExpr(
        "product_id", "product_degree AS degree", "xxhash64(product_id) AS community"
    )
    singletons = materialize_with_size(singletons.distinct())
    products, modularity = singletons.rows, -1.0
    hot_keys = HotKeys.of(edges.rows, "user_id", "product_id")

    with laid_out(edges, singletons) as layout:
        for sweep in count():
            users, new_modularity = _reassign_nodes(
                layout.with_products, "user", products, edges, hot_keys
            )
            log.info("Modularity after %d sweeps: %.3f", sweep, new_modularity)
            if new_modularity < modularity + min_gain:
                break
            modularity = new_modularity
            merged = _merge_communities(layout, users, products, edges, hot_keys)
            release_materialized(users, products)
            products, _ = _reassign_nodes(
                layout.with_users, "product", merged, edges, hot_keys
            )
            release_materialized(merged)
        internal = layout.with_both(
            users.selectExpr("user_id", "community AS other"),
            products.drop("links"),
            hot_keys,
        )
        internal = (
            internal.filter("community = other")
            .groupBy("product_id", "community")
            .agg(F.expr("count(*) AS links"))
        )
        products = materialize(
            products.drop("links").join(internal, ["product_id", "community"], "left")
        )
    return _summarize_communities(
        as_nodes(
            users, products, "community", "degree", "nvl(links, 0) / degree AS loyalty"
        )
    )


def _build_edges_with_degrees(reviews: DataFrame) -> SizedTable:
    edges = with_degrees = materialize(distinct_links(reviews))
    hot_keys = HotKeys.of(edges, "user_id", "product_id")
    for kind in ("product", "user"):
        degrees = edges.groupBy(f"{kind}_id").agg(
            F.expr(f"double(count(*)) AS {kind}_degree")
        )
        with_degrees = hot_keys.join(with_degrees, degrees, f"{kind}_id")
    return materialize_with_size(with_degrees)


def _find_hot_communities(nodes: DataFrame, edges: SizedTable) -> HotKeys:
    return (
        HotKeys({})
        if edges.fits_broadcast
        else HotKeys.of(nodes, "community", weight="degree")
    )


def _reassign_nodes(
    join_edges: Callable[[DataFrame], DataFrame],
    kind: str,
    neighbours: DataFrame,
    edges: SizedTable,
    hot_keys: HotKeys,
) -> tuple[DataFrame, float]:
    """Move each node of one ``kind`` to its highest-gain community; return the nodes and the new modularity.

    Nodes of the same kind do not affect each other's gain, so all can move in parallel. Community volumes
    are joined to ``neighbours`` first, so the edges are shuffled only once. Edges of hot keys skip the
    repartition by node to avoid skew.
    """
    key = f"{kind}_id"
    volumes = neighbours.groupBy("community").agg(F.expr("sum(degree) AS volume"))
    with_volumes = materialize(
        _find_hot_communities(neighbours, edges).join(
            neighbours.drop("degree", "links"), volumes, "community"
        )
    )
    candidates = join_edges(with_volumes).selectExpr(
        key, f"{kind}_degree AS degree", "community", "volume"
    )

    def select_best(df: DataFrame) -> DataFrame:
        edge_counts = df.groupBy(*df.columns).agg(F.expr("count(*) AS links"))
        gains = edge_counts.selectExpr(
            "* EXCEPT (volume)", f"links - degree * volume / {edges.size} AS gain"
        )
        return top_k_per_group(gains, key, [F.desc("gain"), "community"], 1).drop(
            "place"
        )

    if hot_keys.applies_to(key):
        best = select_best(
            candidates.filter(~hot_keys.is_hot(key)).repartition(key)
        ).union(select_best(candidates.filter(hot_keys.is_hot(key))))
    else:
        best = select_best(candidates.repartition(key))
    assignments, metrics = materialize_with_metrics(
        best, modularity=F.expr(f"nvl(sum(gain / {edges.size}), 0)")
    )
    release_materialized(with_volumes)
    return assignments.drop("gain"), metrics["modularity"]


def _merge_communities(
    layout: LinkLayout,
    users: DataFrame,
    products: DataFrame,
    edges: SizedTable,
    hot_nodes: HotKeys,
) -> DataFrame:
    """Relabel the users of each community whose highest-gain merge is into a larger community.

    Volumes are joined to the nodes because there are far fewer nodes than pairs of adjacent communities.
    """
    nodes = as_nodes(users, products, "community", "degree")
    hot_communities = _find_hot_communities(nodes, edges)
    volumes = nodes.groupBy("community").agg(
        *[
            F.expr(f"sum(if(node_kind = '{kind}', degree, 0)) AS {kind}s")
            for kind in ("user", "product")
        ]
    )
    nodes = materialize(
        hot_communities.join(nodes.drop("degree"), volumes, "community")
    )
    user_nodes, product_nodes = (
        nodes.filter(f"node_kind = '{kind}'").selectExpr(
            f"node_id AS {kind}_id", "community", "users", "products"
        )
        for kind in ("user", "product")
    )
    candidates = (
        layout.with_both(
            user_nodes,
            product_nodes.toDF("product_id", "other", "other_users", "other_products"),
            hot_nodes,
        )
        .filter("community != other")
        .selectExpr(
            "least(community, other) AS low",
            "greatest(community, other) AS high",
            "users * other_products + other_users * products AS chance",
            "(other_users + other_products - users - products) * if(community < other, 1, -1) AS step_up",
        )
        .groupBy("low", "high", "chance", "step_up")
        .count()
        .selectExpr(
            "stack(2, low, high, step_up, high, low, -step_up) AS (community, other, step_up)",
            f"count - chance / {edges.size} AS gain",
        )
    )
    best = top_k_per_group(
        candidates.filter("gain > 0"), "community", [F.desc("gain"), "other"], 1
    )
    proposals = materialize(
        best.filter("step_up > 0 OR step_up = 0 AND community < other")
    )
    # Skip merges whose target is itself merging, since the computed gain would no longer hold.
    merges = hot_communities.join(
        proposals, proposals.selectExpr("community AS other"), "other", "anti"
    )
    merged = hot_communities.join(users, merges, "community", "left")
    merged = materialize(
        merged.selectExpr(
            "user_id", "degree", "coalesce(other, community) AS community"
        )
    )
    release_materialized(proposals, nodes)
    return merged


def _summarize_communities(nodes: DataFrame) -> DataFrame:
    is_product = "node_kind = 'product'"
    communities = nodes.groupBy("community").agg(
        F.expr(
            f"min(struct(-degree, node_id)) FILTER (WHERE {is_product}).node_id AS community_id"
        ),
        F.expr(f"count_if(NOT {is_product}) AS user_count"),
        F.expr(f"count_if({is_product}) AS product_count"),
    )
    return skew_join(nodes, communities, "community").select(
        "node_kind", "node_id", "community_id", "loyalty", "user_count", "product_count"
    )
