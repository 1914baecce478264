-- Per-link totals with the fields of the latest click.
SELECT hash,
       arg_max(short_code, (ts_ms, request_id)) AS short_code,
       arg_max(domain, (ts_ms, request_id)) AS domain,
       arg_max(target_url, (ts_ms, request_id)) AS target_url,
       CAST(SUM(sample_interval) AS BIGINT) AS total_clicks, COUNT(DISTINCT ip) AS unique_visitors,
       MIN(ts_ms) AS first_click, MAX(ts_ms) AS last_click
FROM click_log GROUP BY hash
