SELECT * EXCLUDE (last_change_id) FROM stream_review_upserts
