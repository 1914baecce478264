-- Redirect status of every distinct request against the link table.
WITH r AS (SELECT DISTINCT * FROM requests),
k AS (SELECT *, sha256(split_part(lower(host), ':', 1) || ':' || short_code) AS hash FROM r),
l AS (SELECT hash, id, url, expires_at, is_deleted <> 0 AS deleted FROM links
      QUALIFY ROW_NUMBER() OVER (PARTITION BY hash ORDER BY is_deleted <> 0, id) = 1),
s AS (
  SELECT k.request_id, k.hash, l.id AS link_id, l.url,
         CASE WHEN regexp_matches(lower(coalesce(k.user_agent, '')),
                   'facebookexternalhit|twitterbot|linkedinbot|telegrambot|whatsapp|discordbot|slackbot') THEN 'preview'
              WHEN l.id IS NULL OR l.deleted THEN 'not_found'
              WHEN l.expires_at IS NOT NULL AND l.expires_at <> 0 AND k.ts_ms > l.expires_at THEN 'expired'
              ELSE 'redirect' END AS status
  FROM k LEFT JOIN l USING (hash))
SELECT request_id, status, hash, link_id, CASE WHEN status = 'redirect' THEN url END AS target_url FROM s
