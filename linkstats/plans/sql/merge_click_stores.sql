-- One history of both click stores, each click once, counted per UTC day.
WITH s AS (SELECT DISTINCT * FROM click_slots),
l AS (SELECT DISTINCT * FROM click_log),
n AS (
  SELECT make_timestamp(CAST(trunc(double3) AS BIGINT) * 1000)::DATE AS event_date, _sample_interval AS n FROM s
  WHERE NOT EXISTS (
    SELECT 1 FROM l
    WHERE hash = index1 AND link_id = blob1 AND user_id IS NOT DISTINCT FROM blob2 AND short_code = blob3 AND domain = blob4
      AND target_url = blob5 AND user_agent IS NOT DISTINCT FROM blob6 AND ip = blob7 AND referer = blob8 AND country = blob9
      AND region = blob10 AND city = blob11 AND timezone = blob12 AND language = blob13 AND os = blob14 AND browser = blob15
      AND browser_version = blob16 AND device_type = blob17 AND device_model = blob18 AND colo = blob19
      AND latitude = double1 AND longitude = double2 AND ts_ms = trunc(double3) AND sample_interval = _sample_interval)),
h AS (SELECT make_timestamp(ts_ms * 1000)::DATE AS event_date, sample_interval AS n, 1 AS log FROM l
      UNION ALL SELECT event_date, n, 0 FROM n),
i AS (SELECT event_date, count(*) AS given
      FROM (SELECT make_timestamp(ts_ms * 1000)::DATE AS event_date FROM click_log
            UNION ALL SELECT make_timestamp(CAST(trunc(double3) AS BIGINT) * 1000)::DATE FROM click_slots)
      GROUP BY event_date)
SELECT event_date, count(*) FILTER (log = 1) AS from_log, count(*) FILTER (log = 0) AS from_slots,
       any_value(given) - count(*) AS copies, CAST(sum(n) AS BIGINT) AS clicks
FROM h JOIN i USING (event_date) GROUP BY event_date
