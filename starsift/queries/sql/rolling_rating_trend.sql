WITH series AS (
    SELECT product_id, unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM monthly_totals
    GROUP BY product_id
)
SELECT s.product_id, (s.month_no // 12)::INT AS review_year, (s.month_no % 12 + 1)::INT AS review_month,
       coalesce(max(n) FILTER (t.month_no = s.month_no), 0) AS review_count,
       max(total / n) FILTER (t.month_no = s.month_no) AS avg_score,
       coalesce(sum(n), 0)::BIGINT AS rolling_count, sum(total) / sum(n) AS rolling_score
FROM series s
LEFT JOIN monthly_totals t
       ON t.product_id = s.product_id AND t.month_no BETWEEN s.month_no - 11 AND s.month_no
GROUP BY s.product_id, s.month_no
