SELECT user_id, product_id, score, review_time, helpfulness
FROM checked_records
WHERE reason IS NULL
