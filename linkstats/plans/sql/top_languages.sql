-- Visitor languages without weights by clicks, ties by language; first 100 rows.
WITH named AS (
  SELECT * REPLACE (CASE WHEN trim(split_part(language, ';', 1)) IN ('', '*') THEN 'unknown'
                         ELSE lower(trim(split_part(language, ';', 1))) END AS language)
  FROM click_log)
SELECT language, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sample_interval) DESC, language) AS INTEGER) AS rank
FROM named
GROUP BY language
QUALIFY rank <= 100
