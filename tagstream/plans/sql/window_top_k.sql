-- with: decoded tokens
SELECT window_start, window_end, hashtag, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank FROM (
    SELECT to_timestamp(created_date // 180000 * 180) AS window_start, to_timestamp(created_date // 180000 * 180 + 180) AS window_end,
      hashtag, count(*) AS count
    FROM tokens WHERE created_date IS NOT NULL GROUP BY 1, 2, 3)
) WHERE rank <= 20
