SELECT * EXCLUDE (loaded_at) FROM dated_reviews
