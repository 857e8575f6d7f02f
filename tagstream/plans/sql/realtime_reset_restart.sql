-- with: decoded tokens
SELECT hashtag, count(*) AS count FROM tokens WHERE "timestamp" >= TIMESTAMPTZ '2025-03-10 06:00:00+00' GROUP BY hashtag
