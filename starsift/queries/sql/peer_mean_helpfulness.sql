SELECT product_id, score, avg(helpfulness) AS peer_mean FROM usable_reviews GROUP BY product_id, score
