-- Referrer hosts by clicks, direct excluded: both measures per group, most clicks first, ties by the group columns; first 100 rows.
SELECT referrer, CAST(SUM(sample_interval) AS BIGINT) AS clicks, COUNT(DISTINCT ip) AS unique_visitors,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sample_interval) DESC, referrer) AS INTEGER) AS rank
FROM (SELECT *, referer AS referrer FROM click_log WHERE referer <> 'direct') c
GROUP BY referrer
QUALIFY rank <= 100
