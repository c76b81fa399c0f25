WITH acts AS (
    SELECT user_id, product_id, score, review_time // 86400 - (review_time % 86400 < 0)::INT AS day,
           count(DISTINCT product_id) OVER (PARTITION BY user_id) AS products
    FROM usable_reviews
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT product_id) AS matched_products,
       a.products AS products_a, b.products AS products_b
FROM acts a JOIN acts b USING (product_id, score, day)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.products, b.products
HAVING matched_products >= 3
