SELECT product_id, review_year, review_month, review_year * 12 + review_month - 1 AS month_no,
       count(*) AS n, sum(score) AS total
FROM dated_reviews
GROUP BY ALL
