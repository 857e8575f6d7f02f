-- with: decoded tokens
SELECT to_timestamp(1741564800 + (epoch_us("timestamp") - 1741564800000000) // 180000000 * 180) AS period_start, hashtag, count(*) AS count
FROM tokens WHERE "timestamp" >= TIMESTAMPTZ '2025-03-10 00:00:00+00' GROUP BY 1, 2
