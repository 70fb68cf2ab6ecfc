WITH tags AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses
    FROM (SELECT DISTINCT tweet_id, tag FROM {{tweet_tags}} WHERE kind = 'hashtag')
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets,
    tweets / (a.uses + b.uses - tweets) AS jaccard
FROM tags AS a JOIN tags AS b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
HAVING tweets >= 2
