-- Clicks and active visitors in the 24 hours up to 2027-01-05 00:00 UTC, both ends inclusive.
SELECT CAST(COALESCE(SUM(sample_interval), 0) AS BIGINT) AS clicks_last_24h, COUNT(DISTINCT ip) AS active_visitors
FROM click_log WHERE ts_ms BETWEEN 1799107200000 - 86400000 AND 1799107200000
