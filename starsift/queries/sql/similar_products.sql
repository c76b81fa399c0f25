WITH vectors AS (
    SELECT *, sum(rating * rating) OVER (PARTITION BY product_id) AS squares FROM mean_ratings
)
SELECT a.product_id, b.product_id AS similar_id, count(*) AS common_users,
       sum(a.rating * b.rating) / sqrt(max(a.squares * b.squares)) AS similarity,
       row_number() OVER (
           PARTITION BY a.product_id ORDER BY round(similarity, 9) DESC, b.product_id)::INT AS place
FROM vectors a JOIN vectors b ON a.user_id = b.user_id AND a.product_id <> b.product_id
WHERE a.squares * b.squares > 0
GROUP BY a.product_id, b.product_id
HAVING common_users >= 2
QUALIFY place <= 20
