-- with: decoded tokens
, windows AS (
  SELECT created_date // 180000 * 180000 AS s, hashtag, count(*) AS count
  FROM tokens WHERE created_date IS NOT NULL GROUP BY 1, 2
)
SELECT to_timestamp(w.s // 1000) AS window_start, to_timestamp(w.s // 1000 + 180) AS window_end, w.hashtag, w.count,
  CAST(coalesce(p.count, 0) AS BIGINT) AS previous, CAST(w.count - coalesce(p.count, 0) AS BIGINT) AS change
FROM windows w LEFT JOIN windows p ON p.hashtag = w.hashtag AND p.s = w.s - 180000
