-- The link snapshot after the delete batch at 2027-01-05 00:00 UTC.
WITH l AS (SELECT id, url, user_id, expires_at, hash, short_code, domain, try(decode(attribute)) AS attribute,
         created_at * 1000 AS created_at, updated_at * 1000 AS updated_at, is_deleted <> 0 AS is_deleted FROM links),
ok AS (
  SELECT DISTINCT d.hash FROM link_deletes d JOIN l ON l.hash = d.hash AND NOT l.is_deleted
  WHERE length(d.hash) + length(regexp_replace(d.hash, '[^\x{10000}-\x{10FFFF}]', '', 'g')) BETWEEN 1 AND 100
)
SELECT id, url, user_id, expires_at, hash, short_code, domain, attribute, created_at,
       CASE WHEN hit THEN 1799107200000 ELSE updated_at END AS updated_at, is_deleted OR hit AS is_deleted
FROM (SELECT l.*, (ok.hash IS NOT NULL AND NOT l.is_deleted) AS hit FROM l LEFT JOIN ok USING (hash)) x
