WITH RECURSIVE baskets AS (
    SELECT user_id, product_id, (SELECT count(DISTINCT user_id) FROM mean_ratings) AS all_users,
           count(*) OVER (PARTITION BY product_id) AS users
    FROM mean_ratings
), holders AS (
    SELECT user_id, [product_id] AS product_ids, users, users::DOUBLE AS expected FROM baskets
    UNION ALL
    SELECT user_id, list_append(product_ids, product_id),
           count(*) OVER (PARTITION BY product_ids, product_id) AS together, expected * b.users / all_users
    FROM holders JOIN baskets b USING (user_id)
    WHERE product_id > product_ids[-1]
    QUALIFY together >= 10
)
SELECT DISTINCT product_ids, len(product_ids)::INT AS set_size, users AS user_count, users / expected AS lift
FROM holders
WHERE len(product_ids) >= 2
