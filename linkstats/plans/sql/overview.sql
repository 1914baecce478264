-- Headline totals over all stored clicks.
SELECT CAST(COALESCE(SUM(sample_interval), 0) AS BIGINT) AS total_clicks, COUNT(DISTINCT ip) AS unique_visitors,
       COUNT(DISTINCT hash) AS unique_links, COUNT(DISTINCT country) AS unique_countries
FROM click_log
