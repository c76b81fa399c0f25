SELECT user_id, product_id, review_time, score,
       count(*) OVER same_product AS earlier_count,
       (coalesce(sum(score) OVER same_product, 0) + 150 * avg(score) OVER any_product)
           / (earlier_count + 150) AS score_before
FROM usable_reviews
WINDOW same_product AS (PARTITION BY product_id ORDER BY review_time
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       any_product AS (ORDER BY review_time
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
