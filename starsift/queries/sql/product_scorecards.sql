SELECT product_id, count(*) AS review_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (score = 1) AS stars_1,
       count(*) FILTER (score = 2) AS stars_2,
       count(*) FILTER (score = 3) AS stars_3,
       count(*) FILTER (score = 4) AS stars_4,
       count(*) FILTER (score = 5) AS stars_5,
       count(*) FILTER (score NOT IN (1, 2, 3, 4, 5)) AS other_scores,
       median(score) AS median_score, avg(helpfulness) AS mean_helpfulness, max(review_time) AS last_time
FROM usable_reviews
GROUP BY product_id
