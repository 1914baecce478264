-- Active links whose expiry is before 2027-01-05 00:00 UTC (0 included, null never).
SELECT id, hash, short_code, domain, expires_at
FROM (SELECT id, url, user_id, expires_at, hash, short_code, domain, try(decode(attribute)) AS attribute,
         created_at * 1000 AS created_at, updated_at * 1000 AS updated_at, is_deleted <> 0 AS is_deleted FROM links) l WHERE NOT is_deleted AND expires_at IS NOT NULL AND expires_at < 1799107200000
