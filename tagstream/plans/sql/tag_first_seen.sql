-- with: decoded tokens
SELECT hashtag, min(created_date) AS first_created_date, min("timestamp") AS first_logged, count(*) AS occurrences
FROM tokens GROUP BY hashtag
