-- Links by clicks since 2026-12-29, with fields of the latest click.
SELECT hash,
       arg_max(short_code, (ts_ms, request_id)) AS short_code,
       arg_max(domain, (ts_ms, request_id)) AS domain,
       arg_max(target_url, (ts_ms, request_id)) AS target_url,
       CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sample_interval) DESC, hash) AS INTEGER) AS rank
FROM click_log WHERE ts_ms >= 1798502400000
GROUP BY hash
QUALIFY rank <= 100
