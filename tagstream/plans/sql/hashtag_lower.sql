-- with: decoded
SELECT topic, "partition", "offset", lower(hashtag) AS hashtag FROM decoded
