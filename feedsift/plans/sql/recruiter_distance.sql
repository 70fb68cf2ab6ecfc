WITH RECURSIVE links AS MATERIALIZED {{mention_links}},
reached (user_id, hops, recruiter_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM watched_accounts WHERE segment = 'recruiter'
    UNION ALL
    SELECT other_id, min(hops) + 1, min(recruiter_id)
    FROM reached JOIN links USING (user_id)
    WHERE other_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM (SELECT DISTINCT user_id FROM {{filter_phrase}}) LEFT JOIN reached USING (user_id)
