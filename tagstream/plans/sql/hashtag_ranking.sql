-- with: decoded tokens
SELECT hashtag, count, CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank
FROM (SELECT hashtag, count(*) AS count FROM tokens GROUP BY hashtag)
