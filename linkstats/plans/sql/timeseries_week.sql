-- Clicks and visitors per week: calendar year and ISO week number.
SELECT time_label, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors
FROM (SELECT *, strftime(make_timestamp(ts_ms * 1000), '%Y') || '-W' || lpad(CAST(week(make_timestamp(ts_ms * 1000)) AS VARCHAR), 2, '0') AS time_label FROM click_log) c
GROUP BY time_label ORDER BY time_label LIMIT 100
