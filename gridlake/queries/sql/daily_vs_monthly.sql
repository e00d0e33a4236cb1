WITH daily AS $daily_generation_mix, monthly AS $monthly_demand_summary
SELECT * FROM $day_comparison
