WITH votes AS (
    SELECT *
    FROM usable_reviews
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY review_time DESC, score DESC) = 1
), scored AS (
    SELECT product_id, count(*) AS vote_count,
           (sum(score) + 150 * (SELECT avg(score) FROM votes)) / (count(*) + 150) AS score
    FROM votes
    GROUP BY product_id
)
SELECT product_id, vote_count, review_count - vote_count AS dropped_count, s.score,
       row_number() OVER (ORDER BY round(s.score, 9) DESC, product_id) AS place, b.place AS usual_place
FROM scored s JOIN bayesian_scores b USING (product_id)
