-- with: decoded
SELECT topic, "partition", "offset", hashtag FROM decoded WHERE hashtag IS NOT NULL AND hashtag <> 'null'
