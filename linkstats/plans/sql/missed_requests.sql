-- Codes asked for in vain, with cause, traffic lost and codes that differ only in the case of A-Z.
WITH r AS (SELECT DISTINCT * FROM requests),
k AS (SELECT *, split_part(lower(host), ':', 1) AS domain, sha256(split_part(lower(host), ':', 1) || ':' || short_code) AS hash FROM r),
l AS (SELECT hash, id, expires_at, is_deleted <> 0 AS deleted FROM links
      QUALIFY ROW_NUMBER() OVER (PARTITION BY hash ORDER BY is_deleted <> 0, id) = 1),
m AS (
  SELECT k.domain, k.short_code, k.ts_ms, coalesce(nullif(k.sample_interval, 0), 1) AS weight,
         coalesce(nullif(k.connecting_ip, ''), nullif(k.forwarded_for, ''), nullif(k.real_ip, ''), '0.0.0.0') AS ip,
         CASE WHEN l.id IS NULL THEN 'unknown' WHEN l.deleted THEN 'deleted' ELSE 'expired' END AS cause
  FROM k LEFT JOIN l USING (hash)
  WHERE NOT regexp_matches(lower(coalesce(k.user_agent, '')),
                           'facebookexternalhit|twitterbot|linkedinbot|telegrambot|whatsapp|discordbot|slackbot')
    AND (l.id IS NULL OR l.deleted OR coalesce(l.expires_at <> 0 AND k.ts_ms > l.expires_at, false))),
a AS (
  SELECT domain, short_code, min(cause) AS cause, CAST(sum(weight) AS BIGINT) AS clicks_lost, count(DISTINCT ip) AS visitors,
         min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
  FROM m GROUP BY domain, short_code),
f AS (SELECT DISTINCT domain, short_code AS code,
             translate(short_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM links WHERE is_deleted = 0)
SELECT a.*, coalesce((SELECT list(f.code ORDER BY f.code) FROM f
                      WHERE f.domain = a.domain AND f.code <> a.short_code
                        AND f.folded = translate(a.short_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), []) AS similar_codes
FROM a
