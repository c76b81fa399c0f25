WITH gaps AS (
    SELECT *, review_time::HUGEINT - lag(review_time) OVER (PARTITION BY user_id ORDER BY review_time) AS gap
    FROM usable_reviews
), sittings AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY review_time) AS sitting
    FROM gaps
)
SELECT user_id, min(review_time) AS first_time, max(review_time) AS last_time, count(*) AS review_count,
       count(DISTINCT product_id) AS product_count, avg(score) AS avg_score
FROM sittings
GROUP BY user_id, sitting
HAVING product_count >= 3
