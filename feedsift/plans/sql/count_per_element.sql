SELECT user_id, count(*) AS "count" FROM stored_tweets GROUP BY ALL
