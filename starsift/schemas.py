"""Schemas of the tables that the library reads and writes."""

REVIEW_SCHEMA = "user_id STRING, product_id STRING, score DOUBLE, review_time BIGINT, helpfulness INT"
REVIEW_FIELDS = ["user_id", "product_id", "score", "review_time", "helpfulness"]

# Deduplication key: rows that match on these columns represent the same review.
REVIEW_KEY_COLUMNS = ["user_id", "product_id", "review_time"]

PRODUCT_TOTALS_SCHEMA = "product_id STRING, review_count BIGINT, score_sum DOUBLE"

INPUT_TABLE_SCHEMAS = {
    "reviews": f"{REVIEW_SCHEMA}, loaded_at TIMESTAMP_NTZ",
    "review_blocks": "block_id BIGINT, dump_name STRING, block_text STRING",
    "dump_files": "file_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, file_bytes BINARY",
    "review_changes": (
        "change_id BIGINT, change_type STRING, user_id STRING, product_id STRING, "
        "review_time BIGINT, score DOUBLE, helpful_votes INT, total_votes INT, "
        "changed_at TIMESTAMP_NTZ"
    ),
    "recommend_requests": "request_id BIGINT, user_id STRING",
    "trend_requests": (
        "request_id BIGINT, grain STRING, year_from INT, year_to INT, product_ids ARRAY<STRING>"
    ),
    "script_lines": "line_id BIGINT, script_name STRING, line_text STRING",
}
