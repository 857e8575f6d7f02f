-- with: decoded tokens
SELECT hashtag, count(*) AS occurrences, count(*) FILTER (WHERE late) AS late_occurrences,
  count(*) FILTER (WHERE late) / count(*) AS late_share
FROM (SELECT hashtag, epoch_us("timestamp") // 1000 - created_date::HUGEINT > 180000 AS late FROM tokens WHERE created_date IS NOT NULL)
GROUP BY hashtag
