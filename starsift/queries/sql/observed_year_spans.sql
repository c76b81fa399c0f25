SELECT request_id, coalesce(year_from, min(review_year)) AS first_year,
       coalesce(year_to, max(review_year)) AS last_year, count(DISTINCT review_year)::INT AS year_count
FROM valid_trend_requests LEFT JOIN batch_trend_requests USING (request_id)
WHERE grain = 'year'
GROUP BY request_id, year_from, year_to
