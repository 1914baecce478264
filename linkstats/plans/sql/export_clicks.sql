-- Manifest of the December 2026 export.
SELECT CAST(1799107200000 AS BIGINT) AS export_date, CAST(1796083200000 AS BIGINT) AS start_ms,
       CAST(1798761599999 AS BIGINT) AS end_ms, COUNT(*) AS record_count
FROM click_log WHERE ts_ms BETWEEN 1796083200000 AND 1798761599999
