-- Every landed status as a flat tweet.
flat AS (
  SELECT id AS tweet_id, "user".id AS user_id, "user".name AS user_name, "user".location AS user_loc,
    CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.text ELSE text END AS content,
    coalesce(array_to_string(list_filter(list_transform(entities.hashtags, lambda x: x.text), lambda x: x IS NOT NULL), ','), '') AS hashtag,
    epoch_us(created_at) // 1000 AS created_date,
    lang
  FROM statuses
)
