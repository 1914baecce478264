-- Mobile and tablet clicks of US, DE and JP by country, device type and UTC day.
SELECT country, device_type, time_label, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sample_interval) DESC, country, device_type, time_label) AS INTEGER) AS rank
FROM (SELECT *, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS time_label FROM click_log
      WHERE country IN ('US', 'DE', 'JP') AND device_type IN ('mobile', 'tablet')) c
GROUP BY country, device_type, time_label
QUALIFY rank <= 1000
