-- Preview-crawler requests per existing link and platform, with the distinct IPs of the platform's crawlers.
WITH r AS (SELECT DISTINCT * FROM requests),
k AS (SELECT *, sha256(split_part(lower(host), ':', 1) || ':' || short_code) AS hash,
             lower(coalesce(user_agent, '')) AS agent FROM r),
l AS (SELECT DISTINCT hash FROM links),
p AS (
  SELECT k.*, CASE WHEN contains(agent, 'facebookexternalhit') THEN 'facebook'
                   WHEN contains(agent, 'twitterbot') THEN 'twitter'
                   WHEN contains(agent, 'linkedinbot') THEN 'linkedin'
                   WHEN contains(agent, 'telegrambot') THEN 'telegram'
                   WHEN contains(agent, 'whatsapp') THEN 'whatsapp'
                   WHEN contains(agent, 'discordbot') THEN 'discord'
                   WHEN contains(agent, 'slackbot') THEN 'slack' END AS platform
  FROM k JOIN l USING (hash))
SELECT hash, platform, CAST(SUM(coalesce(nullif(sample_interval, 0), 1)) AS BIGINT) AS shares,
       COUNT(DISTINCT coalesce(nullif(connecting_ip, ''), nullif(forwarded_for, ''), nullif(real_ip, ''), '0.0.0.0')) AS crawler_ips
FROM p WHERE platform IS NOT NULL
GROUP BY hash, platform
