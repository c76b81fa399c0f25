WITH history AS (
    SELECT requester_id, product_id,
           count(*) AS own_n, sum(own_score) AS own_total, sum(own_score * own_score) AS own_squares
    FROM busiest_user_reviews
    GROUP BY requester_id, product_id
)
SELECT product_id, user_id, score, requester_id, own_n, own_total, own_squares
FROM usable_reviews JOIN history USING (product_id)
WHERE user_id <> requester_id
