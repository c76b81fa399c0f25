SELECT product_id,
       (SELECT avg(own_score) FROM busiest_user_reviews)
           + sum(contribution) / (SELECT sum(similarity) FROM busiest_user_neighbors) AS prediction
FROM weighted_deviations
WHERE (SELECT sum(similarity) FROM busiest_user_neighbors) <> 0
GROUP BY product_id
