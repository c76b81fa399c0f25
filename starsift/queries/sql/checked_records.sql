-- Every record with its typed fields, and the reason if a load rejects it.
WITH fields AS (
    SELECT * RENAME (score AS score_text, review_time AS time_text) FROM parse_review_fields
), typed AS (
    SELECT *,
           try_cast(regexp_extract(score_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    AS DOUBLE) AS score,
           try_cast(regexp_extract(time_text, '^[+-]?[0-9]+$') AS BIGINT) AS review_time,
           concat_ws(',', if(user_id IS NULL, 'userId', NULL), if(product_id IS NULL, 'productId', NULL),
                     if(score_text IS NULL, 'score', NULL), if(time_text IS NULL, 'time', NULL),
                     if(helpfulness IS NULL, 'helpfulness', NULL)) AS missing_keys
    FROM fields
)
SELECT *,
       CASE WHEN missing_keys <> '' THEN 'missing_key'
            WHEN score IS NULL OR NOT isfinite(score) THEN 'bad_score'
            WHEN review_time IS NULL THEN 'bad_time' END AS reason
FROM typed JOIN dump_records USING (block_id, record_no)
