-- Countries by clicks for one domain in December 2026, rows 3 to 7 of the ranking.
SELECT country, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sample_interval) DESC, country) AS INTEGER) AS rank
FROM click_log
WHERE domain = 'go.shortbox.example' AND ts_ms BETWEEN 1796083200000 AND 1798761599999
GROUP BY country
QUALIFY rank BETWEEN 3 AND 7
