SELECT word || ': ' || "count" AS line FROM {{count_words}}
