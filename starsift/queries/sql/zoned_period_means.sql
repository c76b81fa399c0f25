WITH zoned AS (
    SELECT product_id, score, timezone('America/New_York', to_timestamp(review_time)) AS local_time,
           year(local_time)::INT AS review_year, month(local_time)::INT AS review_month
    FROM usable_reviews
    WHERE review_time BETWEEN -70000000000 AND 260000000000
)
SELECT product_id, review_year, coalesce(review_month, 0) AS review_month,
       count(*) AS review_count, avg(score) AS avg_score
FROM zoned
GROUP BY GROUPING SETS ((product_id, review_year), (product_id, review_year, review_month))
HAVING min(review_year) BETWEEN 1 AND 9999
