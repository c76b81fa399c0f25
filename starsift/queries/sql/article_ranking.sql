WITH merged AS (
    SELECT DISTINCT group_id, user_id, score, review_time, helpfulness
    FROM usable_reviews JOIN product_variant_groups USING (product_id)
), scored AS (
    SELECT group_id, count(*) AS review_count, avg(score) AS avg_score,
           (sum(score) + 150 * (SELECT avg(score) FROM merged)) / (count(*) + 150) AS score
    FROM merged
    GROUP BY group_id
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, group_id) AS place FROM scored
