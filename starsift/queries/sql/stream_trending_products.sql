SELECT (floor(review_time / 604800)::BIGINT - weeks_back) * 604800 AS window_start, product_id,
       count(*) AS review_count, avg(score) AS avg_score
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM usable_reviews)
WHERE floor(epoch(loaded_at)) - review_time BETWEEN 0 AND 604800
GROUP BY window_start, product_id
HAVING review_count >= 10
