SELECT * EXCLUDE (loaded_at)
FROM usable_reviews
WHERE product_id IN (SELECT unnest(product_ids) FROM trend_requests)
