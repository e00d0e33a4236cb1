WITH months AS (
    SELECT grid_id, date_trunc('month', datetime)::DATE AS month, measure, avg(value) AS avg_mw
    FROM $finite_history
    UNPIVOT INCLUDE NULLS (value FOR measure IN (demand_mw, generation_mw, load_shedding))
    GROUP BY ALL
)
SELECT m.*, p.avg_mw AS prior_avg_mw,
       CASE WHEN p.avg_mw > 0 THEN (m.avg_mw - p.avg_mw) / p.avg_mw * 100 END AS growth_pct
FROM months m
LEFT JOIN months p
    ON p.grid_id = m.grid_id AND p.measure = m.measure AND p.month = m.month - INTERVAL 1 YEAR
