SELECT dump_name,
       count(record_no) AS record_count,
       count(record_no) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'missing_key') AS missing_key,
       count(*) FILTER (reason = 'bad_score') AS bad_score,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       accepted - count(DISTINCT (user_id, product_id, score, review_time, helpfulness))
                  FILTER (reason IS NULL AND record_no IS NOT NULL) AS repeated,
       count(*) FILTER (reason IS NULL AND (score < 1 OR score > 5)) AS off_scale
FROM (SELECT DISTINCT dump_name FROM review_blocks)
LEFT JOIN checked_records USING (dump_name)
GROUP BY dump_name
