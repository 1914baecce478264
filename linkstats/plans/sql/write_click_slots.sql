-- Stored clicks in the positional slot layout.
SELECT hash AS index1, link_id AS blob1, user_id AS blob2, short_code AS blob3, domain AS blob4, target_url AS blob5,
       user_agent AS blob6, ip AS blob7, referer AS blob8, country AS blob9, region AS blob10, city AS blob11,
       timezone AS blob12, language AS blob13, os AS blob14, browser AS blob15, browser_version AS blob16,
       device_type AS blob17, device_model AS blob18, colo AS blob19, latitude AS double1, longitude AS double2,
       CAST(ts_ms AS DOUBLE) AS double3, sample_interval AS _sample_interval
FROM click_log
