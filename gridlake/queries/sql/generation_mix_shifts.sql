WITH days AS (
    SELECT grid_id, source, datetime::DATE AS shift_day, avg(value) AS mean
    FROM $finite_history UNPIVOT (value FOR source IN (gas, liquid_fuel, coal, hydro, solar, wind))
    GROUP BY ALL
), cuts AS (
    SELECT grid_id, source, shift_day,
           count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
           avg(mean) OVER earlier AS mean_before_mw, avg(mean) OVER later AS mean_after_mw,
           var_pop(mean) OVER earlier * days_before + var_pop(mean) OVER later * days_after AS cost
    FROM days
    WINDOW series AS (PARTITION BY grid_id, source ORDER BY shift_day),
           earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY days_before >= 3 AND days_after >= 3
        AND count(DISTINCT mean) OVER (PARTITION BY grid_id, source) > 1
)
SELECT * EXCLUDE (cost) FROM cuts
QUALIFY row_number() OVER (PARTITION BY grid_id, source ORDER BY round(cost, 7), shift_day) = 1
