SELECT product_id, review_count, count(r.place) AS list_count,
       count(*) FILTER (r.place = 1) AS first_count, avg(r.place) AS mean_place
FROM bayesian_scores LEFT JOIN recommend_for_users r USING (product_id)
GROUP BY product_id, review_count
