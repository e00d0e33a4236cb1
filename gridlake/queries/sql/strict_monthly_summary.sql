-- The monthly gold table under the strict rules.
WITH silver AS $silver_strict
SELECT * EXCLUDE (any_shedding) RENAME (net_shedding AS had_outages) FROM $monthly_summary
