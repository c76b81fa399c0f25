SELECT *
FROM (
    SELECT product_id,
           (sum(score) + 150 * (SELECT avg(score) FROM load_review_dump)) / (count(*) + 150) AS score
    FROM load_review_dump
    GROUP BY product_id
)
ORDER BY round(score, 9) DESC, product_id
LIMIT 20
