-- Visitors by the week they were first seen in, and how many of them clicked in each week since.
WITH c AS (SELECT ip, sample_interval, CAST(date_trunc('week', make_timestamp(ts_ms * 1000)) AS DATE) AS week FROM click_log),
f AS (SELECT ip, min(week) AS cohort_week FROM c GROUP BY ip),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, any_value(cohort_size) AS cohort_size,
       count(DISTINCT ip) AS visitors, CAST(sum(sample_interval) AS BIGINT) AS clicks, count(DISTINCT ip) / any_value(cohort_size) AS retention
FROM c JOIN f USING (ip) JOIN s USING (cohort_week) GROUP BY cohort_week, week
