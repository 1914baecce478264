-- Clicks and visitors per UTC day, earliest 100 days.
SELECT time_label, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors
FROM (SELECT *, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS time_label FROM click_log) c
GROUP BY time_label ORDER BY time_label LIMIT 100
