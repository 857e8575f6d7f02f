-- with: decoded tokens
SELECT to_timestamp(s // 1000) AS window_start, to_timestamp(s // 1000 + 10800) AS window_end, hashtag, count(*) AS count FROM (
  SELECT hashtag, (created_date // 1800000 - k) * 1800000 AS s
  FROM tokens, range(0, 6) r(k) WHERE created_date IS NOT NULL
) GROUP BY 1, 2, 3
