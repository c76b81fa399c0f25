WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id) AS copy_no FROM usable_reviews
)
SELECT a.user_id AS requester_id, b.user_id, count(*) FILTER (a.copy_no = 1) AS common_reviews,
       if(count(*) = 1, sign(sum(a.score * b.score)), greatest(-1, least(1,
          sum(a.score * b.score) / sqrt(sum(a.score * a.score) * sum(b.score * b.score))))) AS similarity,
       row_number() OVER (PARTITION BY a.user_id ORDER BY similarity DESC, b.user_id DESC)::INT AS place
FROM numbered a JOIN usable_reviews b ON a.product_id = b.product_id AND a.user_id <> b.user_id
WHERE a.user_id IN (SELECT user_id FROM recommend_requests)
GROUP BY a.user_id, b.user_id
HAVING sum(a.score * a.score) * sum(b.score * b.score) > 0
QUALIFY place <= 1000
