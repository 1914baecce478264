-- Clicks and visitors per local hour in New York, earliest 100 hours.
SELECT time_label, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors
FROM (SELECT *, strftime(timezone('America/New_York', timezone('UTC', make_timestamp(ts_ms * 1000))), '%Y-%m-%d %H:00:00') AS time_label FROM click_log) c
GROUP BY time_label ORDER BY time_label LIMIT 100
