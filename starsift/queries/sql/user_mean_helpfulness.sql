SELECT user_id, avg(helpfulness) AS user_mean FROM usable_reviews GROUP BY user_id
