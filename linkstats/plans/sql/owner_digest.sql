-- Per link owner: this week's traffic against last week's, best links, and links that need care.
WITH l AS (
  SELECT *, is_deleted = 0 AND (expires_at IS NULL OR expires_at = 0 OR expires_at >= 1799107200000) AS live
  FROM links WHERE user_id <> ''),
c AS (SELECT l.user_id, k.hash, k.ip, k.sample_interval AS n, k.ts_ms >= 1799107200000 - 604800000 AS recent
      FROM click_log k JOIN l ON l.hash = k.hash
      WHERE k.ts_ms >= 1799107200000 - 2 * 604800000 AND k.ts_ms < 1799107200000),
h AS (SELECT hash, CAST(sum(n) AS BIGINT) AS clicks FROM c WHERE recent GROUP BY hash),
r AS (SELECT l.user_id, l.hash, short_code, domain, clicks,
             row_number() OVER (PARTITION BY l.user_id ORDER BY clicks DESC, l.hash) AS place
      FROM l JOIN h ON h.hash = l.hash),
t AS (SELECT user_id, list({'hash': hash, 'short_code': short_code, 'domain': domain, 'clicks': clicks} ORDER BY place) AS top_links
      FROM r WHERE place <= 10 GROUP BY user_id),
v AS (SELECT user_id, sum(n) FILTER (recent) AS clicks, sum(n) FILTER (NOT recent) AS earlier,
             count(DISTINCT ip) FILTER (recent) AS visitors
      FROM c GROUP BY user_id),
o AS (SELECT user_id, count(*) FILTER (live) AS live_links,
             count(*) FILTER (live AND hash NOT IN (SELECT hash FROM h)) AS silent_links,
             count(*) FILTER (live AND expires_at <> 0 AND expires_at < 1799107200000 + 604800000) AS expiring_links
      FROM l GROUP BY user_id)
SELECT user_id, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(earlier, 0) AS BIGINT) AS clicks_last_week,
       coalesce(visitors, 0) AS visitors, coalesce(top_links, []) AS top_links, live_links, silent_links, expiring_links
FROM o LEFT JOIN v USING (user_id) LEFT JOIN t USING (user_id)
