-- Peer-adjusted helpfulness and place of every user of the dump.
SELECT user_id, avg(if(g <= u, u, (u + g) / 2)) AS user_helpfulness,
       row_number() OVER (ORDER BY round(user_helpfulness, 9) DESC, user_id) AS place
FROM (
    SELECT user_id,
           avg(helpfulness) OVER (PARTITION BY user_id) AS u,
           avg(helpfulness) OVER (PARTITION BY product_id, score) AS g
    FROM load_review_dump
)
GROUP BY user_id
