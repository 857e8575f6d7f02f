-- with: flat
SELECT tweet_id, hashtag FROM flat
