-- Mean score per product of the dump and UTC month, and per year as month 0.
SELECT product_id, review_year, coalesce(review_month, 0) AS review_month, avg(score) AS avg_score
FROM (
    SELECT *,
           year(make_timestamp(review_time * 1000000))::INT AS review_year,
           month(make_timestamp(review_time * 1000000))::INT AS review_month
    FROM load_review_dump
    WHERE review_time BETWEEN -62135596800 AND 253402300799
)
GROUP BY GROUPING SETS ((product_id, review_year), (product_id, review_year, review_month))
