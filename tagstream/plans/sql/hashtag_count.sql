-- with: decoded tokens
SELECT hashtag, count(*) AS count FROM tokens GROUP BY hashtag
