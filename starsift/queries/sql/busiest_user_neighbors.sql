SELECT user_id, similarity FROM user_similarity ORDER BY similarity DESC, user_id DESC LIMIT 1000
