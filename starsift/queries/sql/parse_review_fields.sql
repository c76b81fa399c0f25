WITH lines AS (
    SELECT block_id, record_no,
           generate_subscripts(string_split(record, chr(10)), 1) AS line_no,
           string_split(unnest(string_split(record, chr(10))), ':') AS parts
    FROM dump_records
), keyed AS (
    SELECT block_id, record_no, line_no, string_split(parts[1], '/')[2] AS key,
           coalesce(array_to_string(
               [regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR p IN parts[2:]], ''
           ), '') AS value
    FROM lines
), voted AS (
    SELECT *,
           [try_cast(regexp_extract(v, '^[+-]?[0-9]+$') AS INT) FOR v IN string_split(value, '/')] AS votes
    FROM keyed
), percents AS (
    SELECT *,
           CASE WHEN votes[2] = 0 THEN 0
                WHEN votes[1]::BIGINT * 100 // votes[2] > 100 THEN 100
                ELSE try_cast(votes[1]::BIGINT * 100 // votes[2] AS INT) END AS percent
    FROM voted
)
SELECT block_id, record_no,
       arg_max(value, line_no) FILTER (key = 'userId') AS user_id,
       arg_max(value, line_no) FILTER (key = 'productId') AS product_id,
       arg_max(value, line_no) FILTER (key = 'score') AS score,
       arg_max(value, line_no) FILTER (key = 'time') AS review_time,
       arg_max(percent, line_no) FILTER (key = 'helpfulness' AND percent IS NOT NULL) AS helpfulness
FROM percents
GROUP BY block_id, record_no
