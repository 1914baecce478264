-- Sliding 24-hour windows (1-hour slide) over every stored click.
WITH w AS (SELECT (floor(ts_ms / 3600000) - k) * 3600000 AS window_start, sample_interval, ip FROM click_log, range(0, 24) t(k))
SELECT CAST(window_start AS BIGINT) AS window_start, CAST(window_start + 86400000 AS BIGINT) AS window_end,
       CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS active_visitors
FROM w GROUP BY window_start
