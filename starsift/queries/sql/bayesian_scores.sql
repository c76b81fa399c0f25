SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, product_id) AS place
FROM (
    SELECT product_id, count(*) AS review_count, avg(score) AS avg_score,
           (sum(score) + 150 * (SELECT avg(score) FROM usable_reviews)) / (count(*) + 150) AS score
    FROM usable_reviews
    GROUP BY product_id
)
