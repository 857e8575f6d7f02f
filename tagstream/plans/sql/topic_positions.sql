SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") + 1 AS next_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM tweet_topic GROUP BY topic, "partition"
