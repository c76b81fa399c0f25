SELECT *, row_number() OVER (PARTITION BY review_year ORDER BY round(score, 9) DESC, product_id)::INT AS place
FROM (
    SELECT review_year, product_id, count(*) AS review_count,
           (sum(score) + 150 * any_value(prior)) / (count(*) + 150) AS score
    FROM (SELECT *, avg(score) OVER (PARTITION BY review_year) AS prior FROM dated_reviews)
    GROUP BY review_year, product_id
)
QUALIFY place <= 20
