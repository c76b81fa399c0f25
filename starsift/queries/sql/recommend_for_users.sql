WITH totals AS (
    SELECT requester_id, sum(similarity) AS total FROM nearest_neighbors GROUP BY requester_id
)
SELECT requester_id, c.product_id, mean_score + sum(contribution) / total AS prediction,
       row_number() OVER (
           PARTITION BY requester_id ORDER BY round(prediction, 9) DESC, c.product_id)::INT AS place
FROM neighbor_contributions c
JOIN totals USING (requester_id)
JOIN user_mean_scores m ON m.user_id = requester_id
ANTI JOIN usable_reviews seen ON seen.user_id = requester_id AND seen.product_id = c.product_id
WHERE total <> 0
GROUP BY requester_id, c.product_id, mean_score, total
QUALIFY place <= 20
