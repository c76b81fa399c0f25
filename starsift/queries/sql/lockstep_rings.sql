WITH RECURSIVE links AS (
    SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS other FROM lockstep_reviewers
), reached AS (
    SELECT user_id, user_id AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id)
)
SELECT user_id, min(origin) AS ring_id, count(*) AS ring_size FROM reached GROUP BY user_id
