SELECT grid_id, datetime::DATE AS day, sum(hours) AS covered_hours,
       sum(generation_mw * hours) AS generation_mwh, sum(demand_mw * hours) AS demand_mwh,
       sum(load_shedding * hours) AS shedding_mwh, sum(generation_mw) AS plain_generation_mwh
FROM (
    SELECT *, least(lead(datetime) OVER (PARTITION BY grid_id ORDER BY datetime),
                    datetime + INTERVAL 1 HOUR, datetime::DATE + INTERVAL 1 DAY) AS until,
           (epoch_us(until) - epoch_us(datetime)) / 3600e6 AS hours
    FROM $finite_history
)
GROUP BY ALL
