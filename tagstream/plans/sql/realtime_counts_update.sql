-- with: decoded tokens
SELECT hashtag, count FROM realtime_view WHERE hashtag NOT IN (SELECT hashtag FROM tokens)
UNION ALL
SELECT hashtag, count(*) AS count FROM tokens GROUP BY hashtag
