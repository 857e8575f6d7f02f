SELECT q.query, lower(q.query) AS hashtag, CAST(coalesce(sum(v.count), 0) AS BIGINT) AS count
FROM (VALUES ('Skyfair'), ('SKYFAIR'), ('null'), ('no_such_tag')) q(query)
LEFT JOIN (SELECT hashtag, count FROM batch_view UNION ALL SELECT hashtag, count FROM realtime_view) v
  ON v.hashtag = lower(q.query)
GROUP BY q.query
