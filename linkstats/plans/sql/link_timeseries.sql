-- Per-link clicks and visitors per UTC day, earliest 100 days per link.
SELECT hash, time_label, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors
FROM (SELECT *, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS time_label FROM click_log) c
GROUP BY hash, time_label
QUALIFY ROW_NUMBER() OVER (PARTITION BY hash ORDER BY time_label) <= 100
