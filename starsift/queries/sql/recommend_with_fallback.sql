WITH entries AS (
    SELECT request_id, place, product_id, 'neighbors' AS basis, prediction AS expected_score
    FROM stream_recommendations
    UNION ALL
    SELECT q.request_id, b.place, b.product_id, 'ranking', b.score
    FROM recommend_requests q
    LEFT JOIN user_mean_scores m USING (user_id)
    JOIN bayesian_scores b ON b.place <= coalesce(m.product_count, 0) + 40
    ANTI JOIN usable_reviews seen ON seen.user_id = q.user_id AND seen.product_id = b.product_id
    ANTI JOIN stream_recommendations s ON s.request_id = q.request_id AND s.product_id = b.product_id
)
SELECT *
FROM (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY basis, place)::INT AS place,
           product_id, basis, expected_score
    FROM entries
)
WHERE place <= 20
