SELECT requester_id, product_id, user_id, similarity, sum(similarity * (score - mean_score)) AS contribution
FROM nearest_neighbors JOIN usable_reviews USING (user_id) JOIN user_mean_scores USING (user_id)
GROUP BY ALL
