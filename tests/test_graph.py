import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from starsift.operators.graph import communities, components, consensus
from starsift.plans.scratch import scratch_scope
from tests import naive
from tests.compare import assert_same_rows
from tests.samples import Review, make_df, edge_case_reviews


def chain(length):
    """Build reviews that form a path graph of alternating users and products."""
    return [
        Review(f"link{i}", f"stop{i + offset}", 5.0)
        for i in range(length)
        for offset in (0, 1)
    ]


REVIEWS = [*edge_case_reviews(), *chain(12), Review("link0", "p3", 4.0)]


def check_biases(spark):
    graph = naive.DenseGraph(REVIEWS)
    counts = Counter([*graph.users, *graph.products])
    expected = [
        (*graph.nodes[i], counts[i], mean)
        for i, mean in enumerate(graph.adjusted_means(10, 150))
    ]
    assert_same_rows(consensus.rating_biases(make_df(spark, REVIEWS)), expected)


def check_reputation(spark):
    graph = naive.DenseGraph(REVIEWS)
    expected = [
        (*node, value)
        for node, value in zip(graph.nodes, graph.reputations(10), strict=True)
    ]
    assert_same_rows(consensus.compute_reputation(make_df(spark, REVIEWS)), expected)


def check_k_core(spark):
    # Add a banded subgraph where pruning cascades inward from both ends over several iterations.
    reviews = REVIEWS + [
        Review(f"b{i}", f"band{i + offset}", 3.0)
        for i in range(9)
        for offset in range(5)
    ]
    scores = defaultdict(list)
    for review in reviews:
        scores[review[:2]].append(review.score)
    expected = [
        (*edge, sum(scores[edge]) / len(scores[edge]))
        for edge in naive.k_core(reviews, 5)
    ]
    assert expected
    assert_same_rows(components.dense_rating_core(make_df(spark, reviews)), expected)


def check_long_chains(spark):
    edges = [(node, node + 2) for node in range(200)] + [(-1, -1)]
    expected = [(node, node % 2) for node in range(202)] + [(-1, -1)]
    assert_same_rows(
        components.connected_components(make_df(spark, edges, "a INT, b INT")), expected
    )


def check_planted_communities(spark):
    rng = random.Random(0)
    reviews = [
        Review(f"{group}{user}", "bestseller", 5.0)
        for group in "abcd"
        for user in range(60)
    ]
    for user, *_ in list(reviews):
        product_groups = [
            user[0] if rng.random() < 0.9 else rng.choice("abcd") for _ in range(7)
        ]
        reviews += [
            Review(user, f"{group}{rng.randrange(15)}", 4.0) for group in product_groups
        ]
    nodes = communities.detect_communities(
        make_df(spark, [*reviews, Review("loner", "rare", 1.0)])
    ).collect()

    assert len(nodes) == len({node[:2] for node in nodes}) == 4 * (60 + 15) + 3
    sizes = Counter((node.community_id, node.node_kind) for node in nodes)
    for node in nodes:
        assert (node.user_count, node.product_count) == (
            sizes[node.community_id, "user"],
            sizes[node.community_id, "product"],
        )
    assert ("user", "loner", "rare", 1.0, 1, 1) in nodes
    majority_communities = [
        Counter(
            node.community_id for node in nodes if node.node_id[0] == group
        ).most_common(1)[0]
        for group in "abcd"
    ]
    assert len({community_id for community_id, _ in majority_communities}) == 4
    assert all(member_count >= 0.95 * 75 for _, member_count in majority_communities)


CHECKS = [check for name, check in list(globals().items()) if name.startswith("check_")]


@pytest.mark.parametrize("broadcasts", [True, False], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize("check", CHECKS)
def test_matches_reference_result(
    check, broadcasts, request, side_by_side, spark, spread_spark
):
    side_by_side(
        request, lambda check, broadcasts: check(spark if broadcasts else spread_spark)
    )


def test_connected_components_without_single_task_finalization(spark, monkeypatch):
    monkeypatch.setattr(components, "FINISHING_EDGES", 0)
    check_long_chains(spark)


def test_scratch_table_count_does_not_grow_with_iterations(spark):
    def count_scratch_tables(iterations):
        with scratch_scope(spark):
            file = consensus.compute_reputation(
                make_df(spark, chain(3)), iterations
            ).inputFiles()[0]
            return len(list(Path(unquote(urlparse(file).path)).parents[1].iterdir()))

    assert count_scratch_tables(1) == count_scratch_tables(4)
