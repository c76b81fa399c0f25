SELECT user_id, avg(score) AS mean_score, count(DISTINCT product_id) AS product_count
FROM usable_reviews
GROUP BY user_id
