-- Geo labels of every distinct request.
SELECT request_id, coalesce(nullif(country, ''), 'Unknown') AS country,
       CASE WHEN nullif(region, '') IS NOT NULL THEN region || ', ' || coalesce(nullif(country, ''), 'Unknown') ELSE coalesce(nullif(country, ''), 'Unknown') END AS region,
       CASE WHEN nullif(city, '') IS NOT NULL THEN city || ', ' || coalesce(nullif(country, ''), 'Unknown') ELSE coalesce(nullif(country, ''), 'Unknown') END AS city,
       coalesce(nullif(timezone, ''), 'UTC') AS timezone, coalesce(nullif(colo, ''), 'Unknown') AS colo,
       CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(latitude) AS DOUBLE) ELSE 0.0 END AS latitude,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(longitude) AS DOUBLE) ELSE 0.0 END AS longitude
FROM (SELECT DISTINCT * FROM requests) r
