-- with: decoded
SELECT * FROM (
  SELECT topic, "partition", "offset", CAST(p - 1 AS INTEGER) AS pos, parts[p] AS hashtag
  FROM (SELECT *, string_split(lower(hashtag), ',') AS parts FROM decoded WHERE hashtag IS NOT NULL AND hashtag <> 'null') q,
       range(1, len(parts) + 1) r(p)
) WHERE hashtag <> ''
