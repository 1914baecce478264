-- Memo hits (latest entry younger than 7 days) for the distinct URLs of the reply batch.
WITH b AS (SELECT DISTINCT url FROM slug_replies),
m AS (SELECT url, slug, confidence, cached_at FROM slug_memo
      QUALIFY ROW_NUMBER() OVER (PARTITION BY url ORDER BY cached_at DESC, slug) = 1),
f AS (SELECT * FROM m WHERE 1799107200000 - cached_at < 604800000)
SELECT b.url, f.url IS NOT NULL AS hit, f.slug, f.confidence, f.cached_at,
       CASE WHEN f.url IS NOT NULL THEN 'cache' END AS method
FROM b LEFT JOIN f USING (url)
