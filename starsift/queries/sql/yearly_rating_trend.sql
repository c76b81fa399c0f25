SELECT product_id, review_year, avg_score
FROM dump_period_means JOIN busiest_dump_products USING (product_id)
WHERE review_month = 0 AND review_year BETWEEN 2009 AND 2012
