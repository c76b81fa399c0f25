-- Held-out reviews by requesters with training reviews, of products that are new to them.
SELECT *
FROM usable_reviews ANTI JOIN training_reviews USING (user_id, product_id)
WHERE review_time >= 1356998400
  AND user_id IN (SELECT user_id FROM recommend_requests)
  AND user_id IN (SELECT user_id FROM training_reviews)
