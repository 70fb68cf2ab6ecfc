SELECT * FROM {{tweet_rows}} WHERE contains(tweet_txt, 'looking for a job in investment banking')
