WITH RECURSIVE links AS MATERIALIZED {{mention_links}},
labelled (user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id
    FROM (SELECT user_id FROM links UNION SELECT user_id FROM {{topic_tweets}})
    UNION ALL
    SELECT links.other_id, min(changed.component_id)
    FROM labelled AS changed
    JOIN links ON links.user_id = changed.user_id
    JOIN recurring.labelled AS known ON known.user_id = links.other_id
    WHERE changed.component_id < known.component_id
    GROUP BY links.other_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
