SELECT * EXCLUDE (loaded_at), 'stored' AS origin FROM usable_reviews
UNION ALL
SELECT *, 'dump'
FROM load_review_dump ANTI JOIN usable_reviews USING (user_id, product_id, review_time)
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id, review_time ORDER BY helpfulness DESC, score DESC) = 1
