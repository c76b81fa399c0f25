SELECT user_id, user_helpfulness
FROM dump_helpfulness
WHERE round(user_helpfulness, 9) > 65 AND place <= 100
