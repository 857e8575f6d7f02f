-- The master table after the upsert of accepted records: stored rows oldest, then
-- records by log time, partition and offset; per column the latest non-null value.
candidates AS (
  SELECT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date,
         [0, 0, 0, 0] AS ord
  FROM master_dataset
  UNION ALL
  SELECT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date,
         [1, epoch_us("timestamp"), "partition", "offset"]
  FROM decoded WHERE tweet_id IS NOT NULL
), merged AS (
  SELECT tweet_id,
    arg_max(user_id, ord) FILTER (WHERE user_id IS NOT NULL) AS user_id,
    arg_max(user_name, ord) FILTER (WHERE user_name IS NOT NULL) AS user_name,
    arg_max(user_loc, ord) FILTER (WHERE user_loc IS NOT NULL) AS user_loc,
    arg_max(content, ord) FILTER (WHERE content IS NOT NULL) AS content,
    arg_max(hashtag, ord) FILTER (WHERE hashtag IS NOT NULL) AS hashtag,
    arg_max(created_date, ord) FILTER (WHERE created_date IS NOT NULL) AS created_date
  FROM candidates GROUP BY tweet_id
), merged_tokens AS (
  SELECT m.tweet_id, m.created_date, t.tag AS hashtag
  FROM merged m, unnest(string_split(lower(m.hashtag), ',')) AS t(tag)
  WHERE m.hashtag IS NOT NULL AND m.hashtag <> 'null' AND t.tag <> ''
)
