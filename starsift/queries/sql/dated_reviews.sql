-- Usable reviews within the UTC years 1-9999.
SELECT *,
       year(make_timestamp(review_time * 1000000))::INT AS review_year,
       month(make_timestamp(review_time * 1000000))::INT AS review_month
FROM usable_reviews
WHERE review_time BETWEEN -62135596800 AND 253402300799
