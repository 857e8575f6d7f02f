-- One row per hashtag token of every decoded record.
tokens AS (
  SELECT d.topic, d."partition", d."offset", d."timestamp", d.user_id, d.created_date, t.tag AS hashtag
  FROM decoded d, unnest(string_split(lower(d.hashtag), ',')) AS t(tag)
  WHERE d.hashtag IS NOT NULL AND d.hashtag <> 'null' AND t.tag <> ''
)
