-- with: decoded merged
SELECT hashtag, count(*) AS count FROM merged_tokens GROUP BY hashtag
