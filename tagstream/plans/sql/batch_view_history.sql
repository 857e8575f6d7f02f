SELECT to_timestamp(a // 1000) AS as_of, hashtag, count(*) AS count FROM (
  SELECT t.tag AS hashtag, m.created_date, (m.created_date // 1800000 + k + 1) * 1800000 AS a
  FROM master_dataset m, unnest(string_split(lower(m.hashtag), ',')) AS t(tag), range(0, 6) r(k)
  WHERE m.hashtag IS NOT NULL AND m.hashtag <> 'null' AND t.tag <> '' AND m.created_date IS NOT NULL
) GROUP BY a, hashtag
