SELECT product_id, prediction
FROM dump_recommendations
WHERE requester_id IN (SELECT user_id FROM busiest_dump_user)
