-- Links not soft-deleted, expired ones included.
SELECT * FROM (SELECT id, url, user_id, expires_at, hash, short_code, domain, try(decode(attribute)) AS attribute,
         created_at * 1000 AS created_at, updated_at * 1000 AS updated_at, is_deleted <> 0 AS is_deleted FROM links) l WHERE NOT is_deleted
