WITH RECURSIVE entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM usable_reviews)
), links AS (
    SELECT a.product_id, b.product_id AS other
    FROM entries a JOIN entries b USING (user_id, review_time, score, helpfulness)
    GROUP BY a.product_id, b.product_id, a.size, b.size
    HAVING count(*) >= 3 AND count(*) * 4 >= least(a.size, b.size)
), reached AS (
    SELECT DISTINCT product_id, product_id AS origin FROM entries
    UNION
    SELECT other, origin FROM reached JOIN links USING (product_id)
), members AS (
    SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id
), contents AS (
    SELECT group_id, count(DISTINCT product_id) AS group_size,
           count(DISTINCT (user_id, review_time, score, helpfulness)) AS group_entries
    FROM members JOIN entries USING (product_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN contents USING (group_id)
