WITH marked AS (
    SELECT *, (datetime - lag(datetime) OVER series <= INTERVAL 1 HOUR
               AND lag(load_shedding) OVER series > 0) IS NOT TRUE AS opens
    FROM $finite_history
    WINDOW series AS (PARTITION BY grid_id ORDER BY datetime)
    QUALIFY load_shedding > 0
)
SELECT grid_id, min(datetime) AS episode_start, max(datetime) AS episode_end,
       count(*) AS reading_count, max(load_shedding) AS peak_shedding_mw,
       first(datetime ORDER BY load_shedding DESC, datetime) AS peak_at,
       sum(load_shedding) AS total_shedding_mwh
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY grid_id ORDER BY datetime) AS run FROM marked)
GROUP BY grid_id, run
