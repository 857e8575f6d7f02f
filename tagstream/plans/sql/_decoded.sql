-- Every log record with its value decoded by the fixed tweet schema: a field is kept
-- only when it has the declared JSON type; a value that is not UTF-8 or not one JSON
-- object gives all fields null.
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value,
    CASE WHEN json_type(j, '$.tweet_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.tweet_id') AS BIGINT) END AS tweet_id,
    CASE WHEN json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(j, '$.user_name') = 'VARCHAR' THEN json_extract_string(j, '$.user_name') END AS user_name,
    CASE WHEN json_type(j, '$.user_loc') = 'VARCHAR' THEN json_extract_string(j, '$.user_loc') END AS user_loc,
    CASE WHEN json_type(j, '$.content') = 'VARCHAR' THEN json_extract_string(j, '$.content') END AS content,
    CASE WHEN json_type(j, '$.hashtag') = 'VARCHAR' THEN json_extract_string(j, '$.hashtag') END AS hashtag,
    CASE WHEN json_type(j, '$.created_date') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.created_date') AS BIGINT) END AS created_date
  FROM (
    SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
    FROM (SELECT *, try(decode(value)) AS s FROM tweet_topic)
  )
)
