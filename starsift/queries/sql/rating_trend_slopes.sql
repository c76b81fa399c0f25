SELECT product_id, count(*) AS review_count, count(DISTINCT (review_year, review_month))::INT AS month_count,
       round(regr_slope(score, review_year + (review_month - 1) / 12), 9) AS yearly_slope
FROM dated_reviews
GROUP BY product_id
HAVING month_count >= 3
