-- with: decoded
SELECT topic, "partition", reason, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset FROM (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'null value'
         WHEN try(decode(value)) IS NULL OR NOT json_valid(try(decode(value))) OR json_type(try(decode(value))) <> 'OBJECT' THEN 'malformed'
         ELSE 'no tweet_id' END AS reason
  FROM decoded WHERE tweet_id IS NULL
) GROUP BY topic, "partition", reason
