WITH marked AS (
    SELECT *, (datetime - lag(datetime) OVER series <= INTERVAL 1 HOUR
               AND generation_mw = lag(generation_mw) OVER series
               AND demand_mw = lag(demand_mw) OVER series) IS NOT TRUE AS opens
    FROM $finite_history
    WINDOW series AS (PARTITION BY grid_id ORDER BY datetime)
)
SELECT grid_id, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS reading_count,
       generation_mw, demand_mw
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY grid_id ORDER BY datetime) AS run FROM marked)
GROUP BY grid_id, run, generation_mw, demand_mw
HAVING run_end - run_start >= INTERVAL 3 HOUR
