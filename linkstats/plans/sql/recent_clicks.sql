-- The 20 newest clicks of the 24 hours up to 2027-01-05 00:00 UTC.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ts_ms DESC, request_id DESC) AS INTEGER) AS rank,
       ts_ms, short_code, country, device_type, sample_interval AS clicks
FROM click_log WHERE ts_ms BETWEEN 1799107200000 - 86400000 AND 1799107200000
QUALIFY rank <= 20
