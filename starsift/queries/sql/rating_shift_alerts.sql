SELECT m.product_id, m.review_year, m.review_month, m.n AS review_count, m.total / m.n AS avg_score,
       sum(b.n)::BIGINT AS baseline_count, sum(b.total) / sum(b.n) AS baseline_score,
       if(avg_score > baseline_score, 'up', 'down') AS direction
FROM monthly_totals m
JOIN monthly_totals b
  ON b.product_id = m.product_id AND b.month_no BETWEEN m.month_no - 12 AND m.month_no - 1
GROUP BY m.product_id, m.review_year, m.review_month, m.n, m.total
HAVING m.n >= 5 AND baseline_count >= 10 AND round(abs(avg_score - baseline_score), 9) >= 1
