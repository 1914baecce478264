-- Per link and dimension, the top 10 groups by clicks.
WITH s AS (
  SELECT hash, 'country' AS dimension, country AS key1, NULL::VARCHAR AS key2, NULL::VARCHAR AS key3, sample_interval, ip FROM click_log
  UNION ALL SELECT hash, 'referrer', referer, NULL, NULL, sample_interval, ip FROM click_log WHERE referer <> 'direct'
  UNION ALL SELECT hash, 'device', device_type, os, browser, sample_interval, ip FROM click_log
  UNION ALL SELECT hash, 'browser', browser, browser_version, NULL, sample_interval, ip FROM click_log
)
SELECT hash, dimension,
       CAST(ROW_NUMBER() OVER (PARTITION BY hash, dimension ORDER BY SUM(sample_interval) DESC, key1, key2, key3) AS INTEGER) AS rank,
       key1, key2, key3, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors
FROM s GROUP BY hash, dimension, key1, key2, key3
QUALIFY rank <= 10
