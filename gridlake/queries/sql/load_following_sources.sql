WITH peaks AS (
    SELECT grid_id, date_trunc('hour', datetime) AS hour, measure, max(value) AS mw
    FROM (UNPIVOT $finite_history ON COLUMNS(* EXCLUDE (grid_id, datetime, remarks))
          INTO NAME measure VALUE value)
    GROUP BY ALL
), ramps AS (
    SELECT b.grid_id, b.hour, b.measure, b.mw - a.mw AS ramp
    FROM peaks a
    JOIN peaks b
      ON b.grid_id = a.grid_id AND b.measure = a.measure AND b.hour = a.hour + INTERVAL 1 HOUR
)
SELECT grid_id, s.measure AS source, count(*) AS ramp_count,
       CASE WHEN min(t.ramp) < max(t.ramp) THEN regr_slope(s.ramp, t.ramp) END AS following_share
FROM ramps s
JOIN ramps t USING (grid_id, hour)
WHERE t.measure = 'generation_mw'
  AND s.measure NOT IN ('generation_mw', 'demand_mw', 'load_shedding')
GROUP BY 1, 2
