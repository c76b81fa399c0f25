SELECT review_year, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
       avg(score) AS avg_score, min(review_time) AS first_time, max(review_time) AS last_time
FROM dated_reviews
GROUP BY review_year
