WITH weighted AS (
    SELECT *, greatest(avg(adjusted) OVER (PARTITION BY user_id) / 100, 0) AS weight
    FROM adjusted_helpfulness
), scored AS (
    SELECT product_id, sum(weight) AS total_weight,
           (sum(weight * score) + 150 * (SELECT avg(score) FROM weighted)) / (sum(weight) + 150) AS score
    FROM weighted
    GROUP BY product_id
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, product_id) AS place FROM scored
