SELECT id AS tweet_id, epoch_us(created_at) // 1000 AS created_date FROM statuses
