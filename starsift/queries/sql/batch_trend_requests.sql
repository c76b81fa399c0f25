SELECT request_id, product_id, review_year, if(grain = 'year', 0, review_month) AS review_month,
       avg(score) AS avg_score
FROM (SELECT *, unnest(list_distinct(product_ids)) AS product_id FROM valid_trend_requests)
JOIN dated_reviews USING (product_id)
WHERE if(grain = 'month', review_year = year_from,
         review_year BETWEEN coalesce(year_from, 1) AND coalesce(year_to, 9999))
GROUP BY ALL
