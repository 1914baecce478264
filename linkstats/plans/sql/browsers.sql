-- Browser versions by clicks: both measures per group, most clicks first, ties by the group columns; first 100 rows.
SELECT browser, browser_version, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sample_interval) DESC, browser, browser_version) AS INTEGER) AS rank
FROM (SELECT * FROM click_log ) c
GROUP BY browser, browser_version
QUALIFY rank <= 100
