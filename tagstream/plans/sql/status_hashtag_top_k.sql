-- with: flat
SELECT hashtag, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT hashtag, count, row_number() OVER (ORDER BY count DESC, hashtag) AS rank FROM (
    SELECT t.tag AS hashtag, count(*) AS count
    FROM flat f, unnest(string_split(lower(f.hashtag), ',')) AS t(tag)
    WHERE f.lang = 'en' AND f.hashtag <> 'null' AND t.tag <> '' GROUP BY 1)
) WHERE rank <= 20
