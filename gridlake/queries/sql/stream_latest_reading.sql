SELECT grid_id, datetime AS latest_datetime, generation_mw, demand_mw, load_shedding,
       last_received_at
FROM (SELECT grid_id, max(received_at) AS last_received_at FROM raw_readings GROUP BY grid_id)
LEFT JOIN (
    FROM $silver_clean QUALIFY datetime = max(datetime) OVER (PARTITION BY grid_id)
) USING (grid_id)
