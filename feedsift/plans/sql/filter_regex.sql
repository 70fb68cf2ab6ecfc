SELECT word, "count" FROM {{word_count_job}} WHERE regexp_full_match(word, '[A-Z][a-z]+')
