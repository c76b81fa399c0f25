WITH targets AS (
    SELECT DISTINCT user_id, product_id FROM testable_reviews WHERE score >= 4
), products AS (
    SELECT product_id, count(*) AS popularity,
           (sum(score) + 150 * (SELECT avg(score) FROM training_reviews)) / (count(*) + 150) AS ranking
    FROM training_reviews
    GROUP BY product_id
), candidates AS (
    SELECT 'neighbors' AS strategy, user_id, product_id, prediction AS merit
    FROM training_predictions
    WHERE neighbor_count = 1000 AND min_common = 1
    UNION ALL
    SELECT unnest(['ranking', 'popularity']), user_id, product_id, unnest([ranking, popularity])
    FROM (SELECT DISTINCT user_id FROM targets), products
), lists AS (
    SELECT *
    FROM candidates ANTI JOIN training_reviews USING (user_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY strategy, user_id ORDER BY round(merit, 9) DESC, product_id) <= 20
), strategies AS (
    SELECT unnest(['neighbors', 'ranking', 'popularity']) AS strategy
), per_user AS (
    SELECT strategy, user_id, count(*) AS wanted, count(merit) AS hits
    FROM (SELECT * FROM strategies, targets) LEFT JOIN lists USING (strategy, user_id, product_id)
    GROUP BY strategy, user_id
)
SELECT strategy, count(user_id) AS user_count, coalesce(sum(hits), 0)::BIGINT AS hit_count,
       avg((hits > 0)::INT) AS hit_rate, avg(hits / wanted) AS mean_recall
FROM strategies LEFT JOIN per_user USING (strategy)
GROUP BY strategy
