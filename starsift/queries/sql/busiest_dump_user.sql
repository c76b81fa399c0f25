SELECT user_id FROM load_review_dump GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
