SELECT (SELECT count(*) FROM reviews) AS row_count,
       count(*) AS review_count,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT (user_id, product_id)) AS pair_count,
       count(*) - count(DISTINCT (user_id, product_id, score, review_time, helpfulness)) AS repeated,
       avg(score) AS global_mean,
       (SELECT min(review_year) FROM dated_reviews) AS first_year,
       (SELECT max(review_year) FROM dated_reviews) AS last_year
FROM usable_reviews
