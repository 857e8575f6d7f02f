SELECT t.tag AS hashtag, count(*) AS count
FROM master_dataset m, unnest(string_split(lower(m.hashtag), ',')) AS t(tag)
WHERE m.hashtag IS NOT NULL AND m.hashtag <> 'null' AND t.tag <> ''
  AND m.created_date >= 1741575600000 AND m.created_date < 1741586400000
GROUP BY 1
