-- with: decoded
SELECT * FROM (
  SELECT topic, "partition", "offset", tweet_id, created_date, epoch_us("timestamp") // 1000 - created_date AS lag_ms FROM decoded
) WHERE created_date IS NOT NULL AND lag_ms > 180000
