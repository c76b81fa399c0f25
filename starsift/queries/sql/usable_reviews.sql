-- Archived reviews without a null or non-finite field.
SELECT user_id, product_id, score, review_time, helpfulness, loaded_at
FROM reviews
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(score)
  AND review_time IS NOT NULL AND helpfulness IS NOT NULL
