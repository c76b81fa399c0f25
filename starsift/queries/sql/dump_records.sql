-- The non-blank records of each block, numbered from 1.
SELECT block_id, dump_name, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
FROM (
    SELECT block_id, dump_name,
           [r FOR r IN string_split(block_text, chr(10) || chr(10))
              IF regexp_matches(r, '[^\x00-\x20]')] AS records
    FROM review_blocks
)
