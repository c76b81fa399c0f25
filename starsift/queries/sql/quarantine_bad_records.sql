SELECT block_id, record_no, reason, missing_keys,
       regexp_replace(record, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS record_text
FROM checked_records
WHERE reason IS NOT NULL
