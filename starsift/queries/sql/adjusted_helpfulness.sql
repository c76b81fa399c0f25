SELECT * EXCLUDE (loaded_at),
       avg(helpfulness) OVER (PARTITION BY user_id) AS user_mean,
       avg(helpfulness) OVER (PARTITION BY product_id, score) AS peer_mean,
       if(peer_mean <= user_mean, user_mean, (user_mean + peer_mean) / 2) AS adjusted
FROM usable_reviews
