SELECT * FROM reading_history
WHERE datetime >= TIMESTAMP '2024-02-29 12:00:00' AND datetime < TIMESTAMP '2024-04-01 06:00:00'
