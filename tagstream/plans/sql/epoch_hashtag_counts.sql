-- with: decoded tokens
SELECT to_timestamp(created_date // 180000 * 180) AS window_start, to_timestamp(created_date // 180000 * 180 + 180) AS window_end,
  hashtag, count(*) AS count
FROM tokens WHERE created_date IS NOT NULL GROUP BY 1, 2, 3
