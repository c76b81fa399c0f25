SELECT * EXCLUDE (user_mean) FROM user_helpfulness u WHERE round(u.user_helpfulness, 9) > 65
