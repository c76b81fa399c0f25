"""Algorithms on the bipartite review graph, where each review is an edge between a user and a product.

A user and a product are distinct nodes even if they share an id. Every iteration is materialized
to a scratch table, which truncates lineage and limits recomputation after executor loss to one step.
"""
