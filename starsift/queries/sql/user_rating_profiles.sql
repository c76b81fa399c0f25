SELECT user_id, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
       avg(score) AS mean_score, avg(helpfulness) AS mean_helpfulness, avg(product_mean) AS crowd_score,
       min(review_time) AS first_time, max(review_time) AS last_time
FROM (SELECT *, avg(score) OVER (PARTITION BY product_id) AS product_mean FROM usable_reviews)
GROUP BY user_id
