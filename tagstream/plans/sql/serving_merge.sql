SELECT hashtag, CAST(sum(count) AS BIGINT) AS count FROM (
  SELECT hashtag, count FROM batch_view UNION ALL SELECT hashtag, count FROM realtime_view) GROUP BY hashtag
