-- Headline totals for one owner from 2026-10-31 to 2026-11-30 00:00 UTC, both ends inclusive.
SELECT CAST(COALESCE(SUM(sample_interval), 0) AS BIGINT) AS total_clicks, COUNT(DISTINCT ip) AS unique_visitors,
       COUNT(DISTINCT hash) AS unique_links, COUNT(DISTINCT country) AS unique_countries
FROM click_log WHERE user_id = 'usr_4f2a' AND ts_ms BETWEEN 1793404800000 AND 1795996800000
