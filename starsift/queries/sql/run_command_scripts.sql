WITH ok AS (
    SELECT line_id, words, [try_cast(regexp_extract(w, '^[0-9]+$') AS DOUBLE) FOR w IN words] AS years
    FROM script_words JOIN validate_command_scripts USING (line_id)
    WHERE status = 'ok'
)
SELECT line_id, product_id AS subject_id, 0 AS period_no, score AS result_value
FROM ok JOIN rank_products ON words[1] = 'rank'
UNION ALL
SELECT line_id, product_id, 0, prediction
FROM ok JOIN dump_recommendations ON words[1] = 'recommend' AND words[2] = requester_id
UNION ALL
SELECT line_id, product_id, review_year, avg_score
FROM ok JOIN dump_period_means ON words[1] = 'evolutionY' AND list_contains(words[4:], product_id)
WHERE review_month = 0 AND review_year BETWEEN coalesce(years[2], 1) AND coalesce(years[3], 9999)
UNION ALL
SELECT line_id, product_id, review_month, avg_score
FROM ok JOIN dump_period_means ON words[1] = 'evolutionM' AND list_contains(words[3:], product_id)
WHERE review_month > 0 AND review_year = years[2]
UNION ALL
SELECT line_id, user_id, 0, user_helpfulness
FROM ok JOIN dump_helpfulness ON words[1] = 'helpfulness'
WHERE round(user_helpfulness, 9) > coalesce(try_cast(words[2] AS INT), 0)
  AND place <= coalesce(try_cast(words[3] AS INT), 20)
