SELECT *, avg(score) OVER (PARTITION BY user_id) AS mean_score,
       row_number() OVER (PARTITION BY user_id, product_id) AS copy_no
FROM usable_reviews
WHERE review_time < 1356998400
