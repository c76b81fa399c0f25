WITH so_far AS (
    SELECT y.review_year, product_id, score, avg(score) OVER (PARTITION BY y.review_year) AS prior
    FROM (SELECT DISTINCT review_year FROM dated_reviews) y
    JOIN dated_reviews r ON r.review_year <= y.review_year
), scored AS (
    SELECT review_year, product_id, count(*) AS review_count,
           (sum(score) + 150 * any_value(prior)) / (count(*) + 150) AS score
    FROM so_far
    GROUP BY review_year, product_id
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY review_year ORDER BY round(score, 9) DESC, product_id) AS place
    FROM scored
)
SELECT *, lag(place) OVER (PARTITION BY product_id ORDER BY review_year) AS previous_place
FROM placed
