SELECT *, row_number() OVER (ORDER BY round(u.user_helpfulness, 9) DESC, user_id) AS place
FROM user_helpfulness u
WHERE round(u.user_helpfulness, 9) > 0
