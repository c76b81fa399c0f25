SELECT review_year, user_id, count(*) AS review_count, avg(if(g <= u, u, (u + g) / 2)) AS user_helpfulness,
       row_number() OVER (
           PARTITION BY review_year ORDER BY round(user_helpfulness, 9) DESC, user_id)::INT AS place
FROM (
    SELECT review_year, user_id,
           avg(helpfulness) OVER (PARTITION BY review_year, user_id) AS u,
           avg(helpfulness) OVER (PARTITION BY review_year, product_id, score) AS g
    FROM dated_reviews
)
GROUP BY review_year, user_id
HAVING review_count >= 5 AND round(user_helpfulness, 9) > 0
QUALIFY place <= 20
