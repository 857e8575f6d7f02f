-- with: decoded merged
SELECT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date FROM merged
