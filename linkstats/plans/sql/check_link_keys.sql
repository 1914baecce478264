-- Values of hash or (domain:short_code) held by more than one link row.
SELECT key_name, key_value, COUNT(*) AS n_rows, list_sort(list(id)) AS ids
FROM (SELECT id, 'hash' AS key_name, hash AS key_value FROM links
      UNION ALL SELECT id, 'code_domain', domain || ':' || short_code FROM links) k
GROUP BY key_name, key_value HAVING COUNT(*) > 1
