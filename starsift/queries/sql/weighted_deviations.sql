SELECT product_id, user_id, sum(similarity * (score - mean_score)) AS contribution
FROM usable_reviews
JOIN busiest_user_neighbors USING (user_id)
JOIN user_mean_scores USING (user_id)
ANTI JOIN busiest_user_reviews USING (product_id)
GROUP BY product_id, user_id
