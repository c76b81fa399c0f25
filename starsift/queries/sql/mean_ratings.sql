-- One row per user and product that a review links.
SELECT user_id, product_id, avg(score) AS rating FROM usable_reviews GROUP BY user_id, product_id
