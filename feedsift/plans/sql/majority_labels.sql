SELECT tweet_id, count_if(seeks_job) > count_if(NOT seeks_job) AS label
FROM tweet_labels
GROUP BY tweet_id
HAVING count_if(seeks_job) <> count_if(NOT seeks_job)
