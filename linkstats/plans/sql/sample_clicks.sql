-- Clicks kept by the seeded md5 draw at rate 1/4, weights times 4.
SELECT * REPLACE (sample_interval * 4 AS sample_interval) FROM click_log
WHERE CAST('0x' || substr(md5('7:' || CAST(request_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.25
