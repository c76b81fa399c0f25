SELECT user_id, count(*) AS review_count, avg(helpfulness) AS user_mean, avg(adjusted) AS user_helpfulness
FROM adjusted_helpfulness
GROUP BY user_id
