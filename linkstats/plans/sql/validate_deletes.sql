-- Delete records whose hash is not 1 to 100 UTF-16 code units long.
SELECT seq, NOT bad AS valid, CASE WHEN bad THEN ['hash'] ELSE []::VARCHAR[] END AS broken
FROM (SELECT seq, hash IS NULL
             OR length(hash) + length(regexp_replace(hash, '[^\x{10000}-\x{10FFFF}]', '', 'g')) NOT BETWEEN 1 AND 100 AS bad
      FROM link_deletes) d
