WITH marked AS (
    SELECT *, (datetime - lag(datetime) OVER series <= INTERVAL 3 HOUR) IS NOT TRUE AS opens
    FROM $finite_history
    WHERE load_shedding > 0
    WINDOW series AS (PARTITION BY grid_id ORDER BY datetime)
)
SELECT grid_id, min(datetime) AS incident_start, max(datetime) AS incident_end,
       count(*) AS reading_count, max(load_shedding) AS peak_shedding_mw,
       sum(load_shedding) AS total_shedding_mwh
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY grid_id ORDER BY datetime) AS run FROM marked)
GROUP BY grid_id, run
