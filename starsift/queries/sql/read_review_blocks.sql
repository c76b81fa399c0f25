SELECT regexp_replace(record, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS record FROM dump_records
