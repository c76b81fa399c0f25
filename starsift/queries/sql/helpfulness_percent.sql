SELECT change_id, helpful_votes, total_votes,
       CASE WHEN total_votes = 0 THEN 0
            WHEN helpful_votes::BIGINT * 100 // total_votes > 100 THEN 100
            ELSE try_cast(helpful_votes::BIGINT * 100 // total_votes AS INT) END AS helpfulness
FROM review_changes
