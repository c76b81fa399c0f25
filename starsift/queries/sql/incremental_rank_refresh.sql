WITH merged AS (
    SELECT product_id, count(*) AS n,
           (sum(score) + 150 * (SELECT avg(score) FROM merge_review_changes)) / (count(*) + 150) AS score
    FROM merge_review_changes
    GROUP BY product_id
)
SELECT product_id, coalesce(b.review_count, 0) AS old_count, coalesce(m.n, 0) AS new_count,
       b.score AS old_score, m.score AS new_score
FROM bayesian_scores b FULL JOIN merged m USING (product_id)
