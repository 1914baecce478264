-- Countries of the clicks captured from the request log, by clicks.
WITH r AS (SELECT DISTINCT * FROM requests),
k AS (SELECT *, sha256(split_part(lower(host), ':', 1) || ':' || short_code) AS hash FROM r),
l AS (SELECT hash, id, expires_at, is_deleted <> 0 AS deleted FROM links
      QUALIFY ROW_NUMBER() OVER (PARTITION BY hash ORDER BY is_deleted <> 0, id) = 1),
c AS (
  SELECT k.ts_ms, k.request_id, coalesce(nullif(k.country, ''), 'Unknown') AS country,
         coalesce(nullif(k.connecting_ip, ''), nullif(k.forwarded_for, ''), nullif(k.real_ip, ''), '0.0.0.0') AS ip,
         coalesce(nullif(k.sample_interval, 0), 1) AS sample_interval
  FROM k JOIN l USING (hash)
  WHERE NOT regexp_matches(lower(coalesce(k.user_agent, '')),
                           'facebookexternalhit|twitterbot|linkedinbot|telegrambot|whatsapp|discordbot|slackbot')
    AND NOT l.deleted AND NOT coalesce(l.expires_at <> 0 AND k.ts_ms > l.expires_at, false))
SELECT country, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sample_interval) DESC, country) AS INTEGER) AS rank
FROM c GROUP BY country QUALIFY rank <= 100
