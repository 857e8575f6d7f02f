-- with: decoded tokens
SELECT hashtag, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT hashtag, count, row_number() OVER (ORDER BY count DESC, hashtag) AS rank
  FROM (SELECT hashtag, count(*) AS count FROM tokens GROUP BY hashtag)
) WHERE rank <= 20
