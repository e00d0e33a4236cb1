WITH measured AS (
    SELECT grid_id, datetime, date_trunc('hour', datetime) AS hour, load_shedding, measure, mw
    FROM $finite_history
    UNPIVOT INCLUDE NULLS (mw FOR measure IN (
        COLUMNS(* EXCLUDE (grid_id, datetime, generation_mw, load_shedding, remarks))))
), calm AS (
    SELECT grid_id, hour, measure, avg(mw) AS mw
    FROM measured GROUP BY ALL HAVING max(load_shedding) <= 0
), compared AS (
    SELECT r.grid_id, e.episode_start, r.measure, r.datetime, r.mw, avg(c.mw) AS usual
    FROM measured r
    JOIN $shedding_episodes e
      ON e.grid_id = r.grid_id AND r.datetime BETWEEN e.episode_start AND e.episode_end
    LEFT JOIN calm c
      ON c.grid_id = r.grid_id AND c.measure = r.measure AND hour(c.hour) = hour(r.hour)
     AND c.hour < r.hour AND c.hour >= r.hour - INTERVAL 14 DAY
    GROUP BY ALL
)
SELECT grid_id, episode_start, measure, count(mw + usual) AS compared_readings,
       avg(mw) FILTER (usual IS NOT NULL) AS actual_mw,
       avg(usual) FILTER (mw IS NOT NULL) AS baseline_mw
FROM compared
GROUP BY ALL
