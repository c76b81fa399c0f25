SELECT 'user' AS id_kind, user_id AS requested_id, count(*) AS request_count,
       user_id IN (SELECT user_id FROM usable_reviews) AS is_known
FROM recommend_requests
WHERE user_id IS NOT NULL
GROUP BY user_id
UNION ALL
SELECT 'product', id, count(DISTINCT request_id), id IN (SELECT product_id FROM usable_reviews)
FROM (SELECT request_id, unnest(product_ids) AS id FROM trend_requests)
WHERE id IS NOT NULL
GROUP BY id
