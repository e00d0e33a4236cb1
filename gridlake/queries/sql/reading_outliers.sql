WITH centred AS (
    SELECT grid_id, datetime, measure, value_mw,
           median(value_mw) OVER (PARTITION BY grid_id, measure, last_day(datetime)) AS median_mw
    FROM $finite_history UNPIVOT (value_mw FOR measure IN (generation_mw, demand_mw))
)
SELECT *, median(abs(value_mw - median_mw))
              OVER (PARTITION BY grid_id, measure, last_day(datetime)) AS mad_mw
FROM centred
QUALIFY mad_mw > 0 AND abs(value_mw - median_mw) > 6 * mad_mw
