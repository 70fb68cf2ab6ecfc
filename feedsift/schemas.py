"""Explicit schemas for the library's input and output records. Schemas are never inferred."""

# One delivery from an at-least-once topic.
MESSAGE = (
    "message_id bigint, publish_ts timestamp, received_ts timestamp, "
    "ordering_key string, payload string"
)

# One row of a tweet table.
TWEET = "tweet_id string, tweet_txt string, timestamp timestamp, user_id string, screen_name string"
TWEET_COLUMNS = ("tweet_id", "tweet_txt", "timestamp", "user_id", "screen_name")

# A tweet in a backup, with every column stored as a string.
EXPORTED_TWEET = "tweet_id string, tweet_txt string, timestamp string, user_id string, screen_name string"

# A message that failed tweet validation, with the reason and the first invalid field.
REJECT = "message_id bigint, publish_ts timestamp, payload string, reason string, field string"
REJECT_COLUMNS = ("message_id", "publish_ts", "payload", "reason", "field")

# An author's request to delete one of their tweets.
DELETE_NOTICE = "tweet_id string, user_id string"

# One upload to a document store. A null file_text is a tombstone that deletes the path.
UPLOAD = "file_id bigint, file_path string, uploaded_ts timestamp, file_text string"

DOCUMENT = "doc_id bigint, text string"
ROUTING_RULE = (
    "rule_id bigint, phrase string, category string, priority int, enabled boolean"
)
TWEET_LABEL = "label_id bigint, tweet_id string, seeks_job boolean, holdout boolean"
ACCOUNT_LABEL = "user_id string, automated boolean, holdout boolean"
WATCHED_ACCOUNT = "entry_id bigint, user_id string, segment string, added_ts timestamp, removed_ts timestamp"

# Persisted sketches for estimating distinct author counts and audience overlap.
AUTHOR_SUMMARY = "day date, route string, row_count bigint, author_sketch binary"
AUDIENCE_SUMMARY = "category string, audience binary"
