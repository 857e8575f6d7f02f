SELECT id AS tweet_id, CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.text ELSE text END AS content FROM statuses
