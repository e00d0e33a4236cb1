WITH silver AS (FROM reading_history)
SELECT * EXCLUDE (net_shedding) RENAME (any_shedding AS had_outages) FROM $monthly_summary
