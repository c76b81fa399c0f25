SELECT * EXCLUDE (loaded_at) FROM usable_reviews SEMI JOIN busiest_user_neighbors USING (user_id)
