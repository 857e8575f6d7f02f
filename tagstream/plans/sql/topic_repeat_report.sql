-- with: decoded
SELECT tweet_id, count(*) AS messages, count(DISTINCT value) AS distinct_values, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM decoded WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(*) >= 2
