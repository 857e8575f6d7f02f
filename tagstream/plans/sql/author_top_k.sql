-- with: decoded
SELECT user_id, messages, tag_occurrences, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, messages, tag_occurrences, row_number() OVER (ORDER BY messages DESC, user_id) AS rank FROM (
    SELECT d.user_id, count(*) AS messages,
      CAST(sum(CASE WHEN d.hashtag IS NULL OR d.hashtag = 'null' THEN 0
                    ELSE len(list_filter(string_split(lower(d.hashtag), ','), lambda x: x <> '')) END) AS BIGINT) AS tag_occurrences
    FROM decoded d WHERE d.user_id IS NOT NULL GROUP BY d.user_id)
) WHERE rank <= 20
