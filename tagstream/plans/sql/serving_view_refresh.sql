-- with: decoded tokens merged
SELECT hashtag, batch_count, realtime_count, batch_count + realtime_count AS count FROM (
  SELECT hashtag, CAST(sum(b) AS BIGINT) AS batch_count, CAST(sum(r) AS BIGINT) AS realtime_count FROM (
    SELECT hashtag, 0 AS b, 1 AS r FROM tokens WHERE created_date >= 1741586400000
    UNION ALL
    SELECT hashtag, 1, 0 FROM merged_tokens WHERE created_date >= 1741575600000 AND created_date < 1741586400000
  ) GROUP BY hashtag)
