WITH weighted AS (
    SELECT *, pow(0.5, (1388534400 - review_time::DOUBLE) / 31536000) AS weight
    FROM usable_reviews
    WHERE review_time < 1388534400
), scored AS (
    SELECT product_id, count(*) AS review_count,
           (sum(weight * score) + 150 * (SELECT avg(score) FROM weighted)) / (sum(weight) + 150) AS score
    FROM weighted
    GROUP BY product_id
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, product_id) AS place FROM scored
