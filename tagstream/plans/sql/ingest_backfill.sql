-- with: flat decoded
SELECT DISTINCT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date FROM flat
WHERE lang = 'en'
  AND tweet_id NOT IN (SELECT tweet_id FROM decoded WHERE tweet_id IS NOT NULL)
  AND tweet_id NOT IN (SELECT tweet_id FROM master_dataset)
