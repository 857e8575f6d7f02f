-- with: decoded flat
, published AS (
  SELECT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date FROM flat WHERE lang = 'en'
), log_tweets AS (
  SELECT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date,
         [1, epoch_us("timestamp"), "partition", "offset"] AS ord
  FROM decoded
  UNION ALL
  SELECT *, [2, 0, 0, 0] FROM published
), candidates AS (
  SELECT *, [0, 0, 0, 0] AS ord FROM master_dataset
  UNION ALL
  SELECT * FROM log_tweets WHERE tweet_id IS NOT NULL
), merged AS (
  SELECT tweet_id,
    arg_max(hashtag, ord) FILTER (WHERE hashtag IS NOT NULL) AS hashtag,
    arg_max(created_date, ord) FILTER (WHERE created_date IS NOT NULL) AS created_date
  FROM candidates GROUP BY tweet_id
), sides AS (
  SELECT t.tag AS hashtag, 1 AS b, 0 AS r
  FROM merged m, unnest(string_split(lower(m.hashtag), ',')) AS t(tag)
  WHERE m.hashtag IS NOT NULL AND m.hashtag <> 'null' AND t.tag <> ''
    AND m.created_date >= 1741575600000 AND m.created_date < 1741586400000
  UNION ALL
  SELECT t.tag, 0, 1
  FROM log_tweets l, unnest(string_split(lower(l.hashtag), ',')) AS t(tag)
  WHERE l.hashtag IS NOT NULL AND l.hashtag <> 'null' AND t.tag <> '' AND l.created_date >= 1741586400000
)
SELECT hashtag, batch_count, realtime_count, batch_count + realtime_count AS count FROM (
  SELECT hashtag, CAST(sum(b) AS BIGINT) AS batch_count, CAST(sum(r) AS BIGINT) AS realtime_count
  FROM sides GROUP BY hashtag)
