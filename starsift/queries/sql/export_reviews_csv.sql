SELECT * EXCLUDE (loaded_at) FROM usable_reviews
