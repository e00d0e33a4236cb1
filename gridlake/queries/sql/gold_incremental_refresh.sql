WITH silver AS $silver_merge, daily AS $daily_mix, monthly AS (
    SELECT * EXCLUDE (net_shedding) RENAME (any_shedding AS had_outages) FROM $monthly_summary
)
SELECT *, EXISTS (
    FROM silver s
    WHERE s.origin = 'inserted' AND s.grid_id = c.grid_id
      AND date_trunc('month', s.datetime) = date_trunc('month', c.day)
) AS refreshed
FROM $day_comparison c
