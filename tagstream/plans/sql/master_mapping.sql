-- with: decoded
SELECT topic, "partition", "offset", "timestamp", tweet_id, user_id, user_name, user_loc, content, hashtag, created_date
FROM decoded WHERE tweet_id IS NOT NULL
