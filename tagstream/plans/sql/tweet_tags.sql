-- with: decoded tokens
SELECT topic, "partition", "offset", created_date, hashtag FROM tokens
