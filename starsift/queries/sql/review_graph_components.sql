WITH RECURSIVE links AS (
    SELECT 'user' AS node_kind, user_id AS node_id, 'product' AS other_kind, product_id AS other_id
    FROM mean_ratings
    UNION ALL
    SELECT 'product', product_id, 'user', user_id FROM mean_ratings
), labels (node_kind, node_id, component_id) USING KEY (node_kind, node_id) AS (
    SELECT DISTINCT 'product', product_id, product_id FROM mean_ratings
    UNION ALL
    SELECT other_kind, other_id, min(changed.component_id)
    FROM labels changed
    JOIN links ON links.node_kind = changed.node_kind AND links.node_id = changed.node_id
    LEFT JOIN recurring.labels known ON known.node_kind = other_kind AND known.node_id = other_id
    WHERE known.component_id IS NULL OR changed.component_id < known.component_id
    GROUP BY other_kind, other_id
)
SELECT *,
       count(*) FILTER (node_kind = 'user') OVER (PARTITION BY component_id) AS user_count,
       count(*) FILTER (node_kind = 'product') OVER (PARTITION BY component_id) AS product_count
FROM labels
