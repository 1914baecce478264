-- Clicks of one domain and country in November 2026, both ends inclusive.
SELECT * FROM click_log
WHERE domain = 'go.shortbox.example' AND country = 'DE' AND ts_ms BETWEEN 1793491200000 AND 1796083199999
