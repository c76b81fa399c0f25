SELECT * EXCLUDE (loaded_at) FROM usable_reviews
UNION ALL
SELECT * EXCLUDE (loaded_at) FROM usable_reviews
