WITH trials AS (
    SELECT unnest([2, 10, 50, 150, 1000]) AS prior_weight, * FROM bayesian_scores
), scored AS (
    SELECT prior_weight, product_id, review_count, place AS default_place,
           (avg_score * review_count + prior_weight * (SELECT avg(score) FROM usable_reviews))
               / (review_count + prior_weight) AS score
    FROM trials
)
SELECT prior_weight, product_id, review_count, score,
       row_number() OVER (PARTITION BY prior_weight ORDER BY round(score, 9) DESC, product_id)::INT AS place,
       default_place
FROM scored
QUALIFY place <= 20
