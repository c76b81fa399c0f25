WITH named AS (
    SELECT line_id, words[1] AS command, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
    FROM script_words
), unknown AS (
    SELECT line_id, arg_min(word, word_no) AS id
    FROM named
    WHERE command = 'recommend' AND word_no = 2 AND word NOT IN (SELECT user_id FROM load_review_dump)
       OR (command = 'evolutionM' AND word_no >= 3 OR command = 'evolutionY' AND word_no >= 4)
          AND word NOT IN (SELECT product_id FROM load_review_dump)
    GROUP BY line_id
), numbered AS (
    SELECT *, [try_cast(regexp_extract(w, '^[+-]?[0-9]+$') AS INT) FOR w IN words] AS numbers
    FROM script_words
)
SELECT line_id, script_name,
       CASE WHEN len(words) = 0 THEN 'blank'
            WHEN words[1] NOT IN ('rank', 'recommend', 'evolutionY', 'evolutionM', 'helpfulness')
                THEN 'unknown_command'
            WHEN words[1] = 'evolutionM' AND len(words) < 3 OR words[1] = 'evolutionY' AND len(words) < 4
                THEN 'missing_argument'
            WHEN words[1] = 'evolutionM' AND NOT regexp_full_match(words[2], '[0-9]+') THEN 'bad_number'
            WHEN words[1] = 'helpfulness' AND len(words) >= 2 AND numbers[2] IS NULL THEN 'bad_number'
            WHEN words[1] = 'helpfulness' AND len(words) >= 3 AND coalesce(numbers[3], -1) < 0
                THEN 'bad_number'
            WHEN id IS NOT NULL THEN 'unknown_id'
            ELSE 'ok' END AS status,
       if(status = 'unknown_id', id, NULL) AS unknown_id
FROM numbered LEFT JOIN unknown USING (line_id)
