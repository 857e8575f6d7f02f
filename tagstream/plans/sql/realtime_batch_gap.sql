-- with: decoded tokens merged
SELECT hashtag, realtime_count, batch_count, realtime_count - batch_count AS gap FROM (
  SELECT hashtag, CAST(sum(r) AS BIGINT) AS realtime_count, CAST(sum(b) AS BIGINT) AS batch_count FROM (
    SELECT hashtag, 1 AS r, 0 AS b FROM tokens WHERE created_date >= 1741575600000 AND created_date < 1741586400000
    UNION ALL
    SELECT hashtag, 0, 1 FROM merged_tokens WHERE created_date >= 1741575600000 AND created_date < 1741586400000
  ) GROUP BY hashtag)
