SELECT * FROM {{tweet_rows}}
WHERE NOT contains(tweet_txt, 'looking for a job in investment banking')
