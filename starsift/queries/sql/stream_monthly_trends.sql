SELECT product_id, review_year, review_month, n AS review_count, total / n AS avg_score
FROM monthly_totals
