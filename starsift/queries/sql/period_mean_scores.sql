SELECT product_id, review_year, count(*) AS review_count, avg(score) AS avg_score
FROM dated_reviews
GROUP BY product_id, review_year
ORDER BY review_year, product_id
