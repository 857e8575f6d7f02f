SELECT hashtag, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT hashtag, count, row_number() OVER (ORDER BY count DESC, hashtag) AS rank FROM (
    SELECT hashtag, CAST(sum(count) AS BIGINT) AS count FROM (
      SELECT hashtag, count FROM batch_view UNION ALL SELECT hashtag, count FROM realtime_view) GROUP BY hashtag)
) WHERE rank <= 20
