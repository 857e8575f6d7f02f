SELECT topic, "partition", start_offset, count(*) FILTER (WHERE "offset" >= start_offset) AS messages
FROM tweet_topic JOIN (
  SELECT topic, "partition",
    coalesce(min("offset") FILTER (WHERE epoch_us("timestamp") >= 1741586400000000), max("offset") + 1) AS start_offset
  FROM tweet_topic GROUP BY topic, "partition"
) USING (topic, "partition")
GROUP BY topic, "partition", start_offset
