-- Per-link clicks and visitors per local hour in Berlin, earliest 100 hours per link.
SELECT hash, time_label, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors
FROM (SELECT *, strftime(timezone('Europe/Berlin', timezone('UTC', make_timestamp(ts_ms * 1000))), '%Y-%m-%d %H:00:00') AS time_label
      FROM click_log) c
GROUP BY hash, time_label
QUALIFY ROW_NUMBER() OVER (PARTITION BY hash ORDER BY time_label) <= 100
