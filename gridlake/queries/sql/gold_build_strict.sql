WITH silver AS $silver_strict, daily AS $daily_mix, monthly AS $strict_monthly_summary
SELECT * FROM $day_comparison
