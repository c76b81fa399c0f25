WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM mean_ratings QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM baskets a JOIN baskets b USING (product_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
