"""Collaborative filtering.

User-based predictions use a mean-centered neighborhood model (based on Resnick et al., CSCW 1994):

* User similarity is the cosine similarity over all pairs of two users' scores for the same product.
* A requester's neighbors are the ``k`` most similar users, with ties broken by higher id.
* The prediction for an unseen product is the requester's mean score plus the neighbors' deviations
  from their own means, weighted by similarity and divided by the total similarity of all neighbors.
  It is not clamped to the rating scale.
"""
