WITH remaining AS (
    SELECT * FROM $parsed_bronze QUALIFY NOT bool_or(is_junk) OVER (PARTITION BY batch_id)
), silver AS (
    SELECT * FROM remaining WHERE is_usable
    QUALIFY row_number() OVER (PARTITION BY grid_id, datetime ORDER BY seq) = 1
), daily AS $daily_mix, monthly AS (
    SELECT * EXCLUDE (net_shedding) RENAME (any_shedding AS had_outages) FROM $monthly_summary
), changes AS (
    SELECT grid_id, datetime::DATE AS day,
           count(*) FILTER (later.seq = earlier.seq) AS kept_readings,
           count(*) FILTER (later.seq <> earlier.seq) AS replaced_readings,
           count(*) FILTER (later.seq IS NULL) AS removed_readings
    FROM $first_arrivals earlier LEFT JOIN silver later USING (grid_id, datetime)
    GROUP BY 1, 2
)
SELECT * FROM changes LEFT JOIN $day_comparison USING (grid_id, day)
