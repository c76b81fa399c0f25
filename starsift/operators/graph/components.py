"""Connected components of a graph, and the k-core of the review graph."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph.links import as_nodes, laid_out
from starsift.operators.recommend.items import mean_ratings
from starsift.plans.scratch import (
    SizedTable,
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    release_materialized,
)
from starsift.plans.skew import lookup_join, skew_join

# At or below this many edges, union-find in a single task is faster than further contraction.
FINISHING_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each endpoint of two-column ``edges``, labelled by the minimum node id.

    Each node is merged into the lowest-hashing node among itself and its neighbours, and the graph is
    contracted accordingly (Bögeholz, Brand and Todor, ICDE 2020). Rehashing in each iteration shrinks
    even a long path by a constant factor. Once at most ``FINISHING_EDGES`` edges remain, a single task
    finishes with union-find.
    """
    leader_mappings: list[SizedTable] = []
    remaining = materialize_with_size(edges.toDF("a", "b"))
    while remaining.size > FINISHING_EDGES or not leader_mappings:
        endpoints = remaining.rows.selectExpr(
            "explode(array(a, b)) AS node",
            f"if(xxhash64({len(leader_mappings)}, a) < xxhash64({len(leader_mappings)}, b), a, b) AS choice",
        )
        leader = F.expr(
            f"min(struct(xxhash64({len(leader_mappings)}, choice), choice)).choice AS leader"
        )
        leader_mappings.append(
            materialize_with_size(endpoints.groupBy("node").agg(leader))
        )
        previous = remaining
        remaining = materialize_with_size(
            _contract_edges(remaining.rows, leader_mappings[-1])
        )
        release_materialized(previous.rows)

    roots = remaining.rows.coalesce(1).mapInArrow(_union_find, remaining.rows.schema)
    for mapping in reversed(leader_mappings):
        resolved = skew_join(
            mapping.rows, roots.toDF("leader", "root"), "leader", "left"
        )
        roots = resolved.selectExpr("node", "coalesce(root, leader) AS leader")
    roots = materialize(roots)
    release_materialized(remaining.rows, *(mapping.rows for mapping in leader_mappings))
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_join(roots, component_ids, "leader").select("node", "component")


def _contract_edges(edges: DataFrame, leaders: SizedTable) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    src_mapped = lookup_join(edges.toDF("node", "b"), leaders, "node").selectExpr(
        "leader AS a", "b AS node"
    )
    both_mapped = lookup_join(src_mapped, leaders, "node").filter("a != leader")
    return both_mapped.selectExpr(
        "least(a, leader) AS a", "greatest(a, leader) AS b"
    ).distinct()


def _union_find(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node of a small graph to the root of its component, using in-memory union-find."""
    parents = {}

    def find_root(node: object) -> object:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in edges:
        for a, b in zip(*batch.to_pydict().values(), strict=True):
            parents[find_root(a)] = find_root(b)
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=batch.schema
        )


def review_graph_components(reviews: DataFrame) -> DataFrame:
    """Return each user's and product's connected component, labelled by its minimum product id, and its size.

    Each user is replaced by edges from one of their products to the rest, so the search runs on products only.
    """
    edges = reviews.select("user_id", "product_id")
    anchor_products = materialize_with_size(
        edges.groupBy("user_id").agg(F.min("product_id").alias("home"))
    )
    product_edges = (
        lookup_join(edges, anchor_products, "user_id")
        .select("home", "product_id")
        .distinct()
    )
    products = materialize_with_size(
        connected_components(product_edges).toDF("product_id", "component_id")
    )
    users = lookup_join(
        anchor_products.rows.toDF("user_id", "product_id"), products, "product_id"
    )

    nodes = as_nodes(users, products.rows, "component_id")
    sizes = nodes.groupBy("component_id").agg(
        F.expr("count_if(node_kind = 'user') AS user_count"),
        F.expr("count_if(node_kind = 'product') AS product_count"),
    )
    return skew_join(nodes, sizes, "component_id").select(
        *nodes.columns, "user_count", "product_count"
    )


def dense_rating_core(
    reviews: DataFrame, min_products: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the k-core: the largest set of ratings in which every user and product meets its minimum degree.

    Each iteration prunes the nodes below their minimum and follows only their edges to decrement the
    degrees of their neighbours. The ratings table is not rewritten between iterations.
    """

    def select_ids(nodes: DataFrame, kind: str) -> DataFrame:
        return nodes.filter(f"node_kind = '{kind}'").selectExpr(f"node_id AS {kind}_id")

    ratings = materialize_with_size(mean_ratings(reviews))
    node_keys = ["node_kind", "node_id"]
    below_min_degree = (
        f"degree < if(node_kind = 'user', {min_products:d}, {min_users:d})"
    )
    prune_count = F.expr(f"count_if({below_min_degree})")
    degrees = (
        as_nodes(ratings.rows, ratings.rows)
        .groupBy(*node_keys)
        .agg(F.expr("count(*) AS degree"))
    )
    nodes, metrics = materialize_with_metrics(degrees, short=prune_count)
    with laid_out(
        ratings, materialize_with_size(select_ids(nodes, "product"))
    ) as layout:
        while metrics["short"]:
            previous, pruned = nodes, nodes.filter(below_min_degree)
            decrements = as_nodes(
                layout.with_products(select_ids(pruned, "product")),
                layout.with_users(select_ids(pruned, "user")),
            )
            remaining = nodes.filter(f"NOT {below_min_degree}").join(
                decrements.groupBy(*node_keys).count(), node_keys, "left"
            )
            degrees = remaining.selectExpr(
                *node_keys, "degree - nvl(count, 0) AS degree"
            )
            nodes, metrics = materialize_with_metrics(degrees, short=prune_count)
            release_materialized(previous)
    users, products = (
        materialize_with_size(select_ids(nodes, kind)) for kind in ("user", "product")
    )
    core = lookup_join(
        lookup_join(ratings.rows, products, "product_id"), users, "user_id"
    )
    return core.select(*ratings.rows.columns)
