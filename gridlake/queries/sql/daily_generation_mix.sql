WITH silver AS (FROM reading_history)
SELECT * FROM $daily_mix
