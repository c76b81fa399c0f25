WITH members AS (
    SELECT user_id, min(review_year) AS cohort_year,
           count(*) OVER (PARTITION BY cohort_year) AS cohort_users
    FROM dated_reviews
    GROUP BY user_id
)
SELECT cohort_year, review_year, cohort_users, count(DISTINCT user_id) AS active_users,
       count(*) AS review_count, avg(score) AS avg_score, avg(helpfulness) AS avg_helpfulness
FROM dated_reviews JOIN members USING (user_id)
GROUP BY cohort_year, review_year, cohort_users
