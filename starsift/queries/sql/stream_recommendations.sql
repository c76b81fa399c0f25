SELECT request_id, lists.* FROM recommend_requests JOIN recommend_for_users lists ON user_id = requester_id
