SELECT route, word, count(*) AS "count", max("timestamp") AS last_seen
FROM (SELECT *, unnest(regexp_extract_all(tweet_txt, '\p{L}+')) AS word FROM {{route_tweets}})
GROUP BY ALL
