-- with: decoded merged
SELECT hashtag, count(*) AS count FROM merged_tokens
WHERE created_date >= 1741575600000 AND created_date < 1741586400000 GROUP BY hashtag
