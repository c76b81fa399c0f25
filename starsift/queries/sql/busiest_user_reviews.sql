SELECT user_id AS requester_id, product_id, score AS own_score
FROM usable_reviews
WHERE user_id = (SELECT user_id FROM usable_reviews GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
