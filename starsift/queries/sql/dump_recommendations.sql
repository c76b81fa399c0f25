-- Top lists from the dump, for its busiest user and for the users that scripts name.
WITH neighbors AS (
    SELECT a.user_id AS requester_id, b.user_id,
           if(count(*) = 1, sign(sum(a.score * b.score)), greatest(-1, least(1,
              sum(a.score * b.score) / sqrt(sum(a.score * a.score) * sum(b.score * b.score))))) AS similarity
    FROM load_review_dump a
    JOIN load_review_dump b ON a.product_id = b.product_id AND a.user_id <> b.user_id
    WHERE a.user_id IN (SELECT user_id FROM busiest_dump_user UNION SELECT words[2] FROM script_words)
    GROUP BY a.user_id, b.user_id
    HAVING sum(a.score * a.score) * sum(b.score * b.score) > 0
    QUALIFY row_number() OVER (PARTITION BY a.user_id ORDER BY similarity DESC, b.user_id DESC) <= 1000
), means AS (
    SELECT user_id, avg(score) AS mean FROM load_review_dump GROUP BY user_id
), totals AS (
    SELECT requester_id, sum(similarity) AS total FROM neighbors GROUP BY requester_id
), pulls AS (
    SELECT requester_id, product_id, sum(similarity * (score - mean)) AS pull
    FROM neighbors JOIN load_review_dump USING (user_id) JOIN means USING (user_id)
    GROUP BY requester_id, product_id
)
SELECT requester_id, p.product_id, mean + pull / total AS prediction
FROM pulls p
JOIN totals USING (requester_id)
JOIN means ON means.user_id = requester_id
ANTI JOIN load_review_dump seen ON seen.user_id = requester_id AND seen.product_id = p.product_id
WHERE total <> 0
QUALIFY row_number() OVER (PARTITION BY requester_id ORDER BY round(prediction, 9) DESC, p.product_id) <= 20
