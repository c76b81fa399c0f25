WITH latest AS (
    SELECT *
    FROM review_changes
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND review_time IS NOT NULL
      AND (change_type = 'delete'
           OR change_type = 'upsert' AND isfinite(score) AND helpful_votes >= 0 AND total_votes >= 0)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id, review_time ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT user_id, product_id, score, review_time, helpfulness, NULL::BIGINT AS last_change_id
FROM usable_reviews ANTI JOIN latest USING (user_id, product_id, review_time)
UNION ALL
SELECT user_id, product_id, score, review_time,
       if(total_votes = 0, 0, least(helpful_votes::BIGINT * 100 // total_votes, 100))::INT, change_id
FROM latest
WHERE change_type = 'upsert'
