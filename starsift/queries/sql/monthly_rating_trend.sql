SELECT product_id, review_month, avg_score
FROM dump_period_means JOIN busiest_dump_products USING (product_id)
WHERE review_month > 0 AND review_year = 2009
