-- All predictions from the training reviews, under eight settings of the neighbour search.
WITH similarities AS (
    SELECT a.user_id AS requester_id, b.user_id, any_value(a.mean_score) AS own_mean,
           count(*) FILTER (a.copy_no = 1) AS common_reviews,
           if(count(*) = 1, sign(sum(a.score * b.score)), greatest(-1, least(1,
              sum(a.score * b.score) / sqrt(sum(a.score * a.score) * sum(b.score * b.score))))) AS similarity
    FROM training_reviews a
    JOIN training_reviews b ON a.product_id = b.product_id AND a.user_id <> b.user_id
    WHERE a.user_id IN (SELECT user_id FROM testable_reviews)
    GROUP BY a.user_id, b.user_id
    HAVING sum(a.score * a.score) * sum(b.score * b.score) > 0
), neighbors AS (
    SELECT *
    FROM (
        SELECT *, unnest([10, 50, 200, 1000, 10, 50, 200, 1000]) AS neighbor_count,
               unnest([1, 1, 1, 1, 2, 2, 2, 2]) AS min_common
        FROM similarities
    )
    WHERE common_reviews >= min_common
    QUALIFY row_number() OVER (
        PARTITION BY neighbor_count, min_common, requester_id ORDER BY similarity DESC, user_id DESC
    ) <= neighbor_count
), weighted AS (
    SELECT *, sum(similarity) OVER (PARTITION BY neighbor_count, min_common, requester_id) AS total
    FROM neighbors
)
SELECT neighbor_count, min_common, requester_id AS user_id, product_id,
       any_value(own_mean) + sum(similarity * (score - mean_score)) / any_value(total) AS prediction
FROM weighted JOIN training_reviews USING (user_id)
WHERE total <> 0
GROUP BY neighbor_count, min_common, requester_id, product_id
