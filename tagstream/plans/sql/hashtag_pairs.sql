-- with: decoded merged
, held AS (SELECT DISTINCT tweet_id, hashtag FROM merged_tokens),
own AS (SELECT hashtag, count(*) AS tweets FROM held GROUP BY hashtag)
SELECT p.*, a.tweets AS tweets_a, b.tweets AS tweets_b
FROM (
  SELECT x.hashtag AS hashtag_a, y.hashtag AS hashtag_b, count(*) AS tweets
  FROM held x JOIN held y ON x.tweet_id = y.tweet_id AND x.hashtag < y.hashtag GROUP BY ALL
) p JOIN own a ON a.hashtag = hashtag_a JOIN own b ON b.hashtag = hashtag_b
