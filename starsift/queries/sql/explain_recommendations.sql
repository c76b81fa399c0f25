SELECT *,
       row_number() OVER (entry ORDER BY contribution DESC, neighbor_id DESC)::INT AS place,
       count(*) OVER entry AS rater_count
FROM (
    SELECT requester_id, product_id, user_id AS neighbor_id, similarity, round(contribution, 9) AS contribution
    FROM neighbor_contributions SEMI JOIN recommend_for_users USING (requester_id, product_id)
)
WINDOW entry AS (PARTITION BY requester_id, product_id)
QUALIFY place <= 3
