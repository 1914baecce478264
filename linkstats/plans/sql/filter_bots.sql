-- Stored clicks whose agent names no bot or crawler.
SELECT * FROM click_log
WHERE NOT regexp_matches(lower(user_agent), 'bot|crawler|spider|scraper|facebook|twitter|linkedin|telegram|whatsapp|discord|slack')
