-- Clicks and visitors per local month in Tokyo.
SELECT time_label, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors
FROM (SELECT *, strftime(timezone('Asia/Tokyo', timezone('UTC', make_timestamp(ts_ms * 1000))), '%Y-%m') AS time_label FROM click_log) c
GROUP BY time_label ORDER BY time_label LIMIT 100
