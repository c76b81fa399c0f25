SELECT product_id, review_year, review_month,
       count(*) FILTER (NOT late) AS published_count, avg(score) FILTER (NOT late) AS published_mean,
       count(*) AS final_count, avg(score) AS final_mean
FROM (
    SELECT *, loaded_at >= make_date(review_year, review_month, 8) + INTERVAL 1 MONTH AS late
    FROM dated_reviews
)
GROUP BY product_id, review_year, review_month
HAVING bool_or(late)
