-- Device combinations by clicks: both measures per group, most clicks first, ties by the group columns; first 100 rows.
SELECT device_type, os, browser, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sample_interval) DESC, device_type, os, browser) AS INTEGER) AS rank
FROM (SELECT * FROM click_log ) c
GROUP BY device_type, os, browser
QUALIFY rank <= 100
